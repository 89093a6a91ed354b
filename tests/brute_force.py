"""Brute-force reference implementations of the graph metrics, used to verify the Spark jobs."""

from collections import Counter, defaultdict
from itertools import combinations, permutations


class Model:
    """An in-memory simple directed graph."""

    def __init__(self, rows, extra_vertices=()):
        self.edges = {
            (src, dst) for src, dst in rows if None not in (src, dst) and src != dst
        }
        self.vertices = {endpoint for edge in self.edges for endpoint in edge} | set(
            extra_vertices
        )
        self.successors, self.predecessors, self.neighbors = (
            defaultdict(set) for _ in range(3)
        )
        for src, dst in self.edges:
            self.successors[src].add(dst)
            self.predecessors[dst].add(src)
            self.neighbors[src].add(dst)
            self.neighbors[dst].add(src)

    def induced(self, vertices):
        return Model(
            [
                edge
                for edge in self.edges
                if all(endpoint in vertices for endpoint in edge)
            ],
            vertices,
        )

    def distances(self, start, adjacency):
        distances, queue = {start: 0}, [start]
        for vertex in queue:
            for neighbor in adjacency[vertex]:
                if neighbor not in distances:
                    distances[neighbor] = distances[vertex] + 1
                    queue.append(neighbor)
        return distances

    def distances_to(self, target):
        return self.distances(target, self.predecessors)

    def weak_components(self):
        return {
            vertex: min(self.distances(vertex, self.neighbors))
            for vertex in self.vertices
        }

    def strong_components(self):
        return {
            vertex: min(
                self.distances(vertex, self.successors).keys()
                & self.distances_to(vertex).keys()
            )
            for vertex in self.vertices
        }

    def cut_vertices(self):
        for vertex in self.vertices:
            subgraph = self.induced(
                self.distances(vertex, self.neighbors).keys() - {vertex}
            )
            sizes = sorted(Counter(subgraph.weak_components().values()).values())
            if len(sizes) > 1:
                yield vertex, len(sizes), sum(sizes[:-1]), sizes[-2]

    def neighborhood_edges(self, vertex):
        return sum(
            pair in self.edges for pair in permutations(self.neighbors[vertex], 2)
        )

    def clustering(self):
        degrees = {vertex: len(self.neighbors[vertex]) for vertex in self.vertices}
        return {
            v: self.neighborhood_edges(v) / (k * (k - 1))
            for v, k in degrees.items()
            if k > 1
        }

    def n_triangles(self):
        return (
            sum(len(self.neighbors[a] & self.neighbors[b]) for a, b in self.ties()) // 3
        )

    def ties(self):
        return {tuple(sorted(edge)) for edge in self.edges}

    def labels(self, iterations):
        labels = {vertex: vertex for vertex in self.vertices}
        for _ in range(iterations):
            votes = defaultdict(Counter)
            for src, dst in self.edges:
                votes[src][labels[dst]] += 1
                votes[dst][labels[src]] += 1
            labels |= {
                vertex: max(sorted(counts), key=counts.get)
                for vertex, counts in votes.items()
            }
        return labels

    def core_numbers(self):
        remaining, cores, k = set(self.vertices), {}, 0
        while remaining:
            vertex = min(remaining, key=lambda v: len(self.neighbors[v] & remaining))
            k = cores[vertex] = max(k, len(self.neighbors[vertex] & remaining))
            remaining.remove(vertex)
        return cores

    def betweenness(self, landmarks):
        scores = dict.fromkeys(self.vertices, 0.0)
        for landmark in landmarks:
            distances, paths = self.distances_to(landmark), {}
            for vertex in distances:
                next_hops = [
                    v
                    for v in self.successors[vertex]
                    if distances.get(v) == distances[vertex] - 1
                ]
                paths[vertex] = [
                    [vertex, *path] for v in next_hops for path in paths[v]
                ] or [[vertex]]
                for path in paths[vertex]:
                    for intermediate in path[1:-1]:
                        scores[intermediate] += 1 / len(paths[vertex])
        return scores

    def shared_donors(self):
        donors = self.predecessors
        return {
            (a, b): (len(donors[a] & donors[b]), len(donors[a] | donors[b]))
            for a, b in combinations(sorted(self.vertices), 2)
        }

    def modularity(self, communities):
        edges = self.ties()
        volumes = Counter(communities[endpoint] for edge in edges for endpoint in edge)
        n_internal = sum(communities[a] == communities[b] for a, b in edges)
        return n_internal / len(edges) - sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )

    def louvain(self):
        weights = {
            vertex: Counter(sorted(self.neighbors[vertex]))
            for vertex in sorted(self.vertices)
        }
        communities = {vertex: vertex for vertex in weights}
        while True:
            assignment = _louvain_local_moves(weights)
            if len(set(assignment.values())) == len(assignment):
                return communities
            communities = {
                vertex: assignment[community]
                for vertex, community in communities.items()
            }
            aggregated = {community: Counter() for community in assignment.values()}
            for vertex, neighbor_weights in weights.items():
                for neighbor, weight in neighbor_weights.items():
                    aggregated[assignment[vertex]][assignment[neighbor]] += weight
            weights = aggregated


def _louvain_local_moves(weights):
    degrees = {
        vertex: sum(neighbor_weights.values())
        for vertex, neighbor_weights in weights.items()
    }
    total_degree = sum(degrees.values())
    volumes = dict(degrees)
    assignment = {vertex: vertex for vertex in weights}
    moved = True
    while moved:
        moved = False
        for vertex, neighbor_weights in weights.items():
            old_community = assignment[vertex]
            volumes[old_community] -= degrees[vertex]
            community_weights = Counter({old_community: 0})
            for neighbor, weight in neighbor_weights.items():
                community_weights[assignment[neighbor]] += weight * (neighbor != vertex)
            gains = {
                c: weight * total_degree - volumes[c] * degrees[vertex]
                for c, weight in community_weights.items()
            }
            assignment[vertex] = max(gains, key=gains.get)
            volumes[assignment[vertex]] += degrees[vertex]
            moved |= assignment[vertex] != old_community
    return assignment
