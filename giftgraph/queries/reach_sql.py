"""SQL definitions of the exact path, reachability and centrality queries."""

from giftgraph.queries.election_sql import (
    DATED_DONATIONS,
    DEGREES,
    DISTANCES,
    NETWORK,
    SINGLE_CITY_GRAPH,
    SAMPLED_LANDMARKS,
    WATCHLIST_LANDMARKS,
)

SAMPLE_LANDMARKS = f"WITH {NETWORK}, {SAMPLED_LANDMARKS} SELECT id FROM landmarks"

SHORTEST_PATHS = f"""WITH RECURSIVE {NETWORK}, {WATCHLIST_LANDMARKS}, {DISTANCES}
SELECT id, landmark, distance FROM distances"""

AVERAGE_PATH_LENGTH = f"""WITH RECURSIVE {NETWORK}, {SAMPLED_LANDMARKS}, {DISTANCES}
SELECT (SELECT count(*) FROM landmarks) AS n_landmarks, count(*) AS n_pairs,
       avg(distance) AS avg_path_length
FROM distances WHERE distance > 0"""

PATH_LENGTH_DISTRIBUTION = f"""WITH RECURSIVE {SINGLE_CITY_GRAPH}, {SAMPLED_LANDMARKS}, {DISTANCES}
SELECT distance, count(*) AS n_pairs,
       sum(count(*)) OVER (ORDER BY distance) / sum(count(*)) OVER () AS cumulative_share
FROM distances WHERE distance > 0 GROUP BY distance"""

WATCHLIST_ROUTES = f"""WITH RECURSIVE {NETWORK}, {WATCHLIST_LANDMARKS},
routes(id, route) USING KEY (id) AS (
    SELECT id, [id] FROM landmarks
    UNION ALL
    SELECT src, min([src] || routes.route) FROM routes JOIN e ON dst = routes.id
    ANTI JOIN recurring.routes r ON r.id = src GROUP BY src)
SELECT id, route[-1] AS landmark, len(route) - 1 AS distance, route FROM routes"""

WATCHLIST_EGO_NETWORKS = f"""WITH RECURSIVE {NETWORK}, {DEGREES}, {WATCHLIST_LANDMARKS},
balls(centre, radius, id) AS (
    SELECT id, 0::BIGINT, id FROM landmarks
    UNION
    SELECT centre, radius + 1, other
    FROM balls JOIN (SELECT id, other FROM adjacent UNION ALL SELECT id, id FROM v) USING (id)
    WHERE radius < 2),
inside AS (
    SELECT s.centre, s.radius, count(*) AS n_edges, sum(valor)::DECIMAL(28, 2) AS valor
    FROM e JOIN balls s ON s.id = src
    JOIN balls d ON d.id = dst AND d.centre = s.centre AND d.radius = s.radius GROUP BY ALL)
SELECT centre AS id, radius, count(*) AS n_vertices, coalesce(max(n_edges), 0) AS n_edges,
       count(seq) AS n_candidates, max(valor) AS valor
FROM balls LEFT JOIN people USING (id) LEFT JOIN inside USING (centre, radius)
WHERE radius > 0 GROUP BY centre, radius"""

TIME_RESPECTING_REACH = f"""WITH RECURSIVE {DATED_DONATIONS},
chains(origin, id, day) AS (
    SELECT src, dst, day FROM dated WHERE src <> dst AND src IN (SELECT id FROM watchlist)
    UNION
    SELECT origin, dst, dated.day FROM chains JOIN dated ON src = id AND dated.day >= chains.day
    WHERE src <> dst)
SELECT origin, id, min(day) AS earliest_day FROM chains WHERE origin <> id GROUP BY ALL"""

MONEY_PAGERANK = f"""WITH RECURSIVE {NETWORK},
shares AS (
    SELECT src, dst, sum(valor) / sum(sum(valor)) OVER (PARTITION BY src) AS share
    FROM donations WHERE src <> dst AND valor > 0 GROUP BY src, dst),
scores(id, score, step) AS (
    SELECT id, 1 / count(*) OVER (), 0 FROM v
    UNION ALL
    SELECT id, 0.85 * coalesce(received, 0)
               + (0.15 + 0.85 * sum(if(gives, 0, score)) OVER ()) / count(*) OVER (), step + 1
    FROM scores
    LEFT JOIN (SELECT DISTINCT src AS id, true AS gives FROM shares) USING (id)
    LEFT JOIN (SELECT dst AS id, sum(score * share) AS received
               FROM scores JOIN shares ON src = id GROUP BY dst) USING (id)
    WHERE step < 20)
SELECT id, score FROM scores WHERE step = 20"""
