"""A small synthetic election dataset and the expected result of each query, computed in plain Python."""

import hashlib
import math
import random
from collections import Counter, defaultdict, namedtuple
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, permutations, product
from statistics import correlation, fmean, linear_regression

from giftgraph.sources.delimited import CANDIDATE_LAYOUT, DONATION_LAYOUT
from tests.brute_force import Model
from tests.helpers import generate_messy_edges, make_raw_line

Person = namedtuple("Person", "seq id nome partido cod_cidade cidade cargo genero")
Gift = namedtuple("Gift", "src dst valor day")
CITIES = {1: "CURITIBA", 2: "LONDRINA", None: None}
# The edges of each connected triad type, for one labelling of its vertices.
TRIADS = {
    "021D": "BA BC",
    "021U": "AB CB",
    "021C": "AB BC",
    "111D": "AB BA CB",
    "111U": "AB BA BC",
    "030T": "AB BC AC",
    "030C": "AB BC CA",
    "201": "AB BA BC CB",
    "120D": "BA BC AC CA",
    "120U": "AB CB AC CA",
    "120C": "AB BC AC CA",
    "210": "AB BA BC CB AC",
    "300": "AB BA BC CB AC CA",
}


def _generate_election_data():
    rng = random.Random(0)
    ids = [
        *(f"v{index:02d}" for index in range(40)),
        "hub",
        "alone",
        None,
        "v01",
        "v02",
        "v03",
    ]
    candidates = []
    for seq, person_id in enumerate(ids):
        party = rng.choice(["P1", "P1", "P2", "P3", None])
        city = rng.choice([1, 1, 2, 2, None])
        office = rng.choice(["PREFEITO", "VEREADOR"])
        gender = rng.choice("MF")
        candidates.append(
            Person(
                seq,
                person_id,
                f"NAME {person_id}",
                party,
                city,
                CITIES[city],
                office,
                gender,
            )
        )
    shared_donor_edges = [
        (f"backer{src}", f"slate{dst}")
        for src in range(6)
        for dst in range(3)
        if src != dst
    ]
    edges = [
        *generate_messy_edges(seed=20, n_edges=150),
        *shared_donor_edges,
        ("v05", "v05"),
        ("v07", "backer5"),
    ]
    amounts = [None, *map(Decimal, ["-3", "0", "1.50", "7", "20", "900"])]
    days = [None, *(date(2016, 9, 1) + timedelta(offset) for offset in range(0, 45, 3))]
    return candidates, [
        Gift(*edge, rng.choice(amounts), rng.choice(days)) for edge in edges
    ]


REGISTER, ROWS = _generate_election_data()
WATCHLIST = ["hub", "v04", "v04", "alone", "stranger", None]
EARLIER_REGISTER = REGISTER[20:42]
EARLIER_ROWS = ROWS[::2]
PEOPLE = {person.id: person for person in reversed(REGISTER) if person.id is not None}
PARTY = defaultdict(
    lambda: None, {person.id: person.partido for person in PEOPLE.values()}
)
NETWORK = Model([row[:2] for row in ROWS], PEOPLE)
GIFTS = [row for row in ROWS if row[:2] in NETWORK.edges]
WATCHED = NETWORK.vertices & set(WATCHLIST)


def tables():
    """Return the rows of each input table as dictionaries."""

    def to_donation_record(row):
        filed_at = datetime.combine(row.day or date(2016, 9, 1), datetime.min.time())
        return row._asdict() | {
            "data": row.day and f"{row.day:%d/%m/%Y}",
            "filed_at": filed_at,
        }

    def to_raw_lines(layout, records):
        return [
            dict(line_id=n, file_name="all", line=make_raw_line(layout, **row))
            for n, row in enumerate(records)
        ]

    return {
        "candidates": [person._asdict() for person in REGISTER],
        "donations": list(map(to_donation_record, ROWS)),
        "watchlist": [dict(id=watched_id) for watched_id in WATCHLIST],
        "candidate_lines": to_raw_lines(
            CANDIDATE_LAYOUT, [dict(id=p.id, partido="OLD") for p in EARLIER_REGISTER]
        ),
        "donation_lines": to_raw_lines(
            DONATION_LAYOUT,
            [dict(src=r.src or "", dst=r.dst or "") for r in EARLIER_ROWS],
        ),
    }


def _sum_amounts(rows):
    amounts = [row.valor for row in rows if row.valor is not None]
    return sum(amounts) if amounts else None


def _mean(values):
    values = list(values)
    return fmean(values) if values else None


def _group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _seeds(city):
    return {
        p.id: p.partido
        for p in reversed(REGISTER)
        if p.cod_cidade == city and p.id is not None
    }


def _city(city):
    return NETWORK.induced(
        set(_seeds(city)).union(*(NETWORK.neighbors[seed] for seed in _seeds(city)))
    )


def _degree(graph, direction, vertex):
    return len(
        {"in": graph.predecessors, "out": graph.successors, "any": graph.neighbors}[
            direction
        ][vertex]
    )


def _path_lengths(graph):
    return [
        hops
        for target in graph.vertices
        for hops in graph.distances_to(target).values()
        if hops
    ]


def _largest_component_coverage(components):
    return 100 * max(Counter(components.values()).values()) / len(components)


def _size_metrics(graph):
    return (
        len(graph.vertices),
        len(graph.edges),
        2 * len(graph.ties()) / len(graph.vertices),
    )


def _summary(graph):
    def sum_excess_degrees(direction):
        return [
            sum(max(_degree(graph, direction, endpoint) - 1, 0) for endpoint in edge)
            for edge in graph.edges
        ]

    metrics = (
        _mean(graph.clustering().values()),
        _mean(_path_lengths(graph)),
        correlation(sum_excess_degrees("in"), sum_excess_degrees("out")),
    )
    return (
        *_size_metrics(graph),
        *metrics,
        _largest_component_coverage(graph.strong_components()),
        _largest_component_coverage(graph.weak_components()),
    )


def _parties_by_community(labels, party_by_id):
    communities = _group_by(
        (vertex for vertex in labels if party_by_id.get(vertex)), labels.get
    )
    return {
        label: sorted(map(party_by_id.get, members))
        for label, members in communities.items()
        if len(members) > 1
    }


def _group_positive_donations(endpoint):
    return _group_by(
        (row for row in GIFTS if (row.valor or 0) > 0),
        lambda row: getattr(row, endpoint),
    )


def boundary_vertices():
    for role, adjacency in (("src", NETWORK.predecessors), ("dst", NETWORK.successors)):
        yield from {
            (neighbor, role)
            for seed in _seeds(1)
            for neighbor in adjacency[seed] - _seeds(1).keys()
        }


def induced_edges():
    for row in tables()["donations"]:
        if row["src"] in PEOPLE and row["dst"] in PEOPLE:
            yield None, row["src"], row["dst"], None, None, row["valor"], row[
                "data"
            ], None, row["filed_at"]


def graph_integrity_report():
    versions = _group_by(
        (person for person in REGISTER if person.id), lambda person: person.id
    ).values()
    edges_by_known_endpoints = Counter(
        sum(endpoint in PEOPLE for endpoint in edge) for edge in NETWORK.edges
    )
    n_null_endpoints = sum(None in row[:2] for row in ROWS)
    yield (
        *(
            len(REGISTER),
            1,
            3,
            sum(len({person.partido for person in rows}) > 1 for rows in versions),
        ),
        *(len(ROWS), n_null_endpoints, len(ROWS) - n_null_endpoints - len(GIFTS)),
        *(
            len(NETWORK.edges),
            len(GIFTS) - len(NETWORK.edges),
            edges_by_known_endpoints[1],
            edges_by_known_endpoints[0],
        ),
        sum(not NETWORK.neighbors[person_id] for person_id in PEOPLE),
    )


def city_graphs():
    rows_by_edge = _group_by(GIFTS, lambda row: row[:2])
    return [
        (city, *edge, _sum_amounts(rows_by_edge[edge]))
        for city in (1, 2)
        for edge in _city(city).edges
    ]


def city_network_summaries():
    return [(city, *_summary(_city(city))) for city in (1, 2)]


def city_community_dominant():
    for city in (1, 2):
        for label, parties in _parties_by_community(
            _city(city).labels(20), _seeds(city)
        ).items():
            yield city, label, *Counter(parties).most_common(1)[0], len(parties)


def null_model_comparison():
    graph = _city(1)
    edges = sorted(graph.edges)
    yield 0, *_summary(graph)
    for trial in range(1, 6):
        shuffled = sorted(
            (hashlib.md5(f"{trial}:{src}:{dst}".encode()).hexdigest(), dst)
            for src, dst in edges
        )
        yield trial, *_summary(
            Model(
                [(src, dst) for (src, _), (_, dst) in zip(edges, shuffled)],
                graph.vertices,
            )
        )


def party_cohesion():
    for party, members in _group_by(filter(PARTY.get, PEOPLE), PARTY.get).items():
        graph = NETWORK.induced(members)
        yield party, *_size_metrics(graph), _mean(
            graph.clustering().values()
        ), _largest_component_coverage(graph.weak_components())


def degree_distribution():
    for direction in ("in", "out", "any"):
        degrees = [_degree(NETWORK, direction, vertex) for vertex in NETWORK.vertices]
        for degree, n_vertices in Counter(degrees).items():
            yield direction, degree, n_vertices, fmean(
                other >= degree for other in degrees
            )


def fit_degree_power_law():
    for direction in ("in", "out"):
        degrees, fits = [
            _degree(NETWORK, direction, vertex) for vertex in NETWORK.vertices
        ], []
        for cutoff in set(degrees) - {0}:
            tail = [
                (degree - 0.5) / (cutoff - 0.5)
                for degree in degrees
                if degree >= cutoff
            ]
            alpha = 1 + len(tail) / sum(
                math.log(degree / (cutoff - 0.5))
                for degree in degrees
                if degree >= cutoff
            )
            ks_distance = max(
                abs(fmean(other >= x for other in tail) - x ** (1 - alpha))
                for x in tail
            )
            fits += [(ks_distance, cutoff, len(tail), alpha)] * (len(tail) >= 50)
        yield from ((direction, *fit[1:], fit[0]) for fit in sorted(fits)[:1])


def degree_profiles():
    degrees = {
        v: len(neighbors) for v, neighbors in NETWORK.neighbors.items() if neighbors
    }
    clustering = NETWORK.clustering()
    for degree, vertices in _group_by(degrees, degrees.get).items():
        rich_club_pairs = combinations(
            (vertex for vertex in degrees if degrees[vertex] > degree), 2
        )
        yield (
            *(
                degree,
                len(vertices),
                _mean(clustering[vertex] for vertex in vertices if degree > 1),
            ),
            fmean(
                fmean(map(degrees.get, NETWORK.neighbors[vertex]))
                for vertex in vertices
            ),
            _mean(b in NETWORK.neighbors[a] for a, b in rich_club_pairs),
        )


def neighborhood_outliers():
    adjacency = {vertex: NETWORK.neighbors[vertex] for vertex in NETWORK.clustering()}
    ego_stats = [
        (v, len(neighbors), len(NETWORK.induced({v, *neighbors}).edges))
        for v, neighbors in adjacency.items()
    ]
    slope, intercept = linear_regression(
        *zip(*((math.log(k), math.log(n_edges)) for _, k, n_edges in ego_stats))
    )
    return [
        (v, k, n, math.exp(intercept) * k**slope, n / math.exp(intercept) / k**slope)
        for v, k, n in ego_stats
    ]


def directed_assortativity():
    for directions in product(("in", "out"), repeat=2):
        degrees = (
            [_degree(NETWORK, direction, edge[i]) for edge in NETWORK.edges]
            for i, direction in enumerate(directions)
        )
        yield *directions, correlation(*degrees)


def attribute_assortativity():
    for attribute in ("partido", "cargo", "genero", "cod_cidade"):
        pairs = [
            tuple(getattr(PEOPLE[v], attribute) for v in edge)
            for edge in NETWORK.induced(PEOPLE).edges
        ]
        pairs = [pair for pair in pairs if None not in pair]
        observed = fmean(a == b for a, b in pairs)
        expected = fmean(a == b for a, _ in pairs for _, b in pairs)
        yield attribute, len(pairs), observed, (observed - expected) / (1 - expected)


def triad_census():
    triad_types = {frozenset(edges.split()): name for name, edges in TRIADS.items()}
    counts = Counter()
    connected = {
        frozenset((v, *pair))
        for v in NETWORK.vertices
        for pair in combinations(NETWORK.neighbors[v], 2)
    }
    for triad in connected:
        edges = NETWORK.induced(triad).edges
        mappings = (dict(zip(order, "ABC")) for order in permutations(triad))
        counts.update(
            {
                triad_types.get(frozenset(mapping[a] + mapping[b] for a, b in edges))
                for mapping in mappings
            }
        )
    return [(name, counts[name]) for name in TRIADS]


def weekly_network_growth():
    weekly_edges = [
        (row.day - timedelta(row.day.weekday()), row[:2]) for row in GIFTS if row.day
    ]
    for week in dict(weekly_edges):
        graph = Model([edge for week_start, edge in weekly_edges if week_start <= week])
        yield week, *_size_metrics(graph), graph.n_triangles()


def shortest_paths():
    return [
        (v, landmark, hops)
        for landmark in WATCHED
        for v, hops in NETWORK.distances_to(landmark).items()
    ]


def path_length_distribution():
    distances, counts = zip(*sorted(Counter(_path_lengths(_city(1))).items()))
    return zip(
        distances,
        counts,
        (cumulative / sum(counts) for cumulative in accumulate(counts)),
    )


def watchlist_routes():
    routes, frontier = {}, [[landmark] for landmark in WATCHED]
    while frontier:
        new_routes = {
            route[0]: route
            for route in sorted(frontier, reverse=True)
            if route[0] not in routes
        }
        routes |= new_routes
        frontier = [
            [donor, *route]
            for vertex, route in new_routes.items()
            for donor in NETWORK.predecessors[vertex]
        ]
    return [
        (vertex, route[-1], len(route) - 1, route) for vertex, route in routes.items()
    ]


def watchlist_ego_networks():
    for centre, radius in product(WATCHED, (1, 2)):
        ego = NETWORK.induced(
            {
                v
                for v, hops in NETWORK.distances(centre, NETWORK.neighbors).items()
                if hops <= radius
            }
        )
        total = _sum_amounts(row for row in GIFTS if row[:2] in ego.edges)
        yield centre, radius, len(ego.vertices), len(ego.edges), len(
            ego.vertices & PEOPLE.keys()
        ), total


def time_respecting_reach():
    for origin in WATCHED:
        earliest = {origin: date.min}
        for row in GIFTS * len(NETWORK.vertices):
            if row.day and earliest.get(row.src, date.max) <= row.day < earliest.get(
                row.dst, date.max
            ):
                earliest[row.dst] = row.day
        yield from (
            (origin, vertex, day)
            for vertex, day in earliest.items()
            if vertex != origin
        )


def money_pagerank():
    outgoing, scores = _group_positive_donations("src"), dict.fromkeys(
        NETWORK.vertices, 1 / len(NETWORK.vertices)
    )
    for _ in range(20):
        dangling_mass = sum(
            score for vertex, score in scores.items() if vertex not in outgoing
        )
        next_scores = dict.fromkeys(scores, (0.15 + 0.85 * dangling_mass) / len(scores))
        for row in sum(outgoing.values(), []):
            next_scores[row.dst] += (
                0.85
                * scores[row.src]
                * float(row.valor / _sum_amounts(outgoing[row.src]))
            )
        scores = next_scores
    return scores.items()


def core_numbers():
    return NETWORK.core_numbers().items()


def landmark_betweenness():
    return _city(1).betweenness(_city(1).vertices).items()


def approx_harmonic_closeness():
    return [
        (v, sum((1 / hops for hops in NETWORK.distances_to(v).values() if hops), 0.0))
        for v in NETWORK.vertices
    ]


def component_sizes():
    for kind, components in (
        ("weak", NETWORK.weak_components()),
        ("strong", NETWORK.strong_components()),
    ):
        for component_id, members in _group_by(components, components.get).items():
            yield kind, component_id, len(members), len(NETWORK.induced(members).edges)


def bow_tie_regions():
    ((core, _),) = Counter(sorted(NETWORK.strong_components().values())).most_common(1)
    upstream, downstream = (
        set(NETWORK.distances(core, adjacency))
        for adjacency in (NETWORK.predecessors, NETWORK.successors)
    )
    regions = {
        "core": upstream & downstream,
        "in": upstream,
        "out": downstream,
        "attached": NETWORK.distances(core, NETWORK.neighbors),
    }
    return [
        (v, next((name for name in regions if v in regions[name]), "apart"))
        for v in NETWORK.vertices
    ]


def hub_removal_coverage():
    ranking = sorted(
        NETWORK.vertices, key=lambda vertex: (-len(NETWORK.neighbors[vertex]), vertex)
    )
    for per_mille in (0, 1, 10, 50):
        subgraph = NETWORK.induced(
            ranking[math.ceil(len(ranking) * per_mille / 1000) :]
        )
        sizes = Counter(subgraph.weak_components().values())
        yield per_mille, len(subgraph.vertices), len(subgraph.edges), len(
            sizes
        ), 100 * max(sizes.values()) / len(ranking)


def cut_vertices():
    return NETWORK.cut_vertices()


def spread_party_labels():
    labels = {
        person_id: (PARTY[person_id], 0) for person_id in PEOPLE if PARTY[person_id]
    }
    for hops in range(1, len(NETWORK.vertices)):
        votes = {
            v: sorted(labels[u][0] for u in NETWORK.neighbors[v] & labels.keys())
            for v in NETWORK.vertices
        }
        labels = {
            v: (max(parties, key=parties.count), hops)
            for v, parties in votes.items()
            if parties
        } | labels
    return [(vertex, *labels.get(vertex, (None, None))) for vertex in NETWORK.vertices]


def community_quality():
    labels = NETWORK.labels(20)
    total_volume = 2 * len(NETWORK.edges)
    for label, size in Counter(labels.values()).items():
        edge_counts = Counter(
            (labels[src] == label) + (labels[dst] == label)
            for src, dst in NETWORK.edges
        )
        volume = 2 * edge_counts[2] + edge_counts[1]
        conductance = (
            edge_counts[1] / min(volume, total_volume - volume)
            if 0 < volume < total_volume
            else None
        )
        yield label, size, edge_counts[2], edge_counts[1], conductance, 2 * edge_counts[
            2
        ] / total_volume - (volume / total_volume) ** 2


def community_money_flows():
    graph = _city(1)
    labels = graph.labels(20)
    city_donations = (row for row in GIFTS if row[:2] in graph.edges)
    flows = _group_by(city_donations, lambda row: (labels[row.src], labels[row.dst]))
    return [
        (*pair, len({row[:2] for row in rows}), _sum_amounts(rows))
        for pair, rows in flows.items()
    ]


def community_party_agreement():
    communities = _parties_by_community(NETWORK.labels(20), PARTY)
    pairs = [
        (label, party) for label, parties in communities.items() for party in parties
    ]
    label_entropy, party_entropy, joint_entropy = (
        -sum(
            n / len(pairs) * math.log(n / len(pairs)) for n in Counter(values).values()
        )
        for values in (*zip(*pairs), pairs)
    )
    purity = sum(
        max(Counter(parties).values()) for parties in communities.values()
    ) / len(pairs)
    yield len(pairs), len(communities), purity, 2 - 2 * joint_entropy / (
        label_entropy + party_entropy
    )


def party_money_flows():
    candidate_donations = (
        row for row in GIFTS if row.src in PEOPLE and row.dst in PEOPLE
    )
    flows = _group_by(candidate_donations, lambda row: (PARTY[row.src], PARTY[row.dst]))
    return [
        (*pair, len(rows), len({row[:2] for row in rows}), _sum_amounts(rows))
        for pair, rows in flows.items()
    ]


def candidate_funding_sources():
    for person_id in PEOPLE:
        donor_groups = [
            {person_id},
            PEOPLE.keys() - {person_id},
            NETWORK.vertices - PEOPLE.keys(),
            {None},
        ]
        received = (
            _sum_amounts(
                row for row in ROWS if row.dst == person_id and row.src in group
            )
            or 0
            for group in donor_groups
        )
        yield person_id, *received, _sum_amounts(
            row for row in GIFTS if row.src == person_id
        ) or 0


def _positive_net_edges():
    totals = {
        edge: _sum_amounts(rows) or 0
        for edge, rows in _group_by(GIFTS, lambda row: row[:2]).items()
    }
    return [Gift(*edge, total, None) for edge, total in totals.items() if total > 0]


def top_donors():
    for recipient, edges in _group_by(
        _positive_net_edges(), lambda edge: edge.dst
    ).items():
        for rank, edge in enumerate(
            sorted(edges, key=lambda edge: (-edge.valor, edge.src))[:3], start=1
        ):
            yield recipient, rank, edge.src, edge.valor, float(
                edge.valor / _sum_amounts(edges)
            )


def money_backbone():
    edges = _positive_net_edges()
    for edge in edges:
        incident_edges = (
            [other for other in edges if other[i] == edge[i]] for i in (0, 1)
        )
        is_significant = [
            float(1 - edge.valor / _sum_amounts(group)) ** (len(group) - 1) <= 0.05
            for group in incident_edges
        ]
        if any(is_significant):
            yield *edge[:3], *is_significant


def trace_money_origins():
    donated, received = (
        {
            v: _sum_amounts(rows)
            for v, rows in _group_positive_donations(endpoint).items()
        }
        for endpoint in ("src", "dst")
    )
    own_funds = +Counter(
        {
            (v, PARTY[v]): float(total - received.get(v, 0))
            for v, total in donated.items()
        }
    )
    outgoing, inflows = _group_positive_donations("src"), Counter()
    for _ in range(20):
        balances, inflows = own_funds + inflows, Counter()
        for (donor, origin), amount in balances.items():
            for row in outgoing[donor]:
                inflows[row.dst, origin] += amount * float(
                    row.valor / max(donated[donor], received.get(donor, 0))
                )
    return [(*key, amount) for key, amount in inflows.items()]


def donation_cycles():
    totals = {
        edge: _sum_amounts(rows)
        for edge, rows in _group_by(GIFTS, lambda row: row[:2]).items()
    }
    paths = [
        [a, b, *rest]
        for a, b in totals
        for rest in ([], *([c] for c in NETWORK.successors[b] - {a}))
    ]
    for path in paths:
        if path[0] == min(path) and (path[-1], path[0]) in totals:
            amounts = [totals[edge] for edge in zip(path, path[1:] + path[:1])]
            yield path, None if None in amounts else min(amounts)


def shared_donor_pairs():
    return [
        (*pair, n_shared, n_shared / n_union)
        for pair, (n_shared, n_union) in NETWORK.shared_donors().items()
        if n_shared >= 3
    ]


def similar_recipients():
    for *pair, _, jaccard in shared_donor_pairs():
        if (
            jaccard >= 0.5
            and min(_degree(NETWORK, "in", vertex) for vertex in pair) >= 5
        ):
            yield *pair, jaccard


def compare_elections():
    earlier_donors = Model([row[:2] for row in EARLIER_ROWS]).predecessors
    for person in EARLIER_REGISTER:
        previous = earlier_donors[person.id]
        current = NETWORK.predecessors[person.id]
        yield person.id, "OLD", PARTY[person.id], len(previous), len(current), len(
            previous & current
        )
