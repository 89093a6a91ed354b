"""SQL definitions of the queries on local structure."""

from giftgraph.queries.election_sql import (
    CLUSTERING,
    DATED_DONATIONS,
    DEGREES,
    ENDPOINT_DEGREES,
    NETWORK,
)

_MEASURED = f"WITH {NETWORK}, {DEGREES}, {ENDPOINT_DEGREES}, {CLUSTERING}"

ADJACENCY_LISTS = f"""{_MEASURED}
SELECT id, coalesce(list(other ORDER BY other) FILTER (gives), []) AS out_neighbors,
       coalesce(list(other ORDER BY other) FILTER (NOT gives), []) AS in_neighbors,
       list_sort(list_distinct(list(other))) AS neighbors
FROM v LEFT JOIN sides USING (id) GROUP BY id"""

OUT_NEIGHBORS = f"SELECT id, out_neighbors FROM ({ADJACENCY_LISTS})"

IN_NEIGHBORS = f"SELECT id, in_neighbors FROM ({ADJACENCY_LISTS})"

NEIGHBORS = f"SELECT id, neighbors FROM ({ADJACENCY_LISTS})"

VERTEX_DEGREES = (
    f"{_MEASURED} SELECT id, in_degree, out_degree, k AS n_of_neighbors FROM degrees"
)

IN_OUT_DEGREES = f"{_MEASURED} SELECT id, in_degree, out_degree FROM degrees"

NEIGHBOR_COUNTS = f"{_MEASURED} SELECT id, k AS n_of_neighbors FROM degrees"

VERTEX_COUNT = f"{_MEASURED} SELECT count(*) AS n_vertices FROM v"

EDGE_COUNT = f"{_MEASURED} SELECT count(*) AS n_edges FROM e"

AVERAGE_DEGREE = f"""{_MEASURED}
SELECT count(*) AS n_vertices, (SELECT count(*) FROM e) AS n_edges, avg(k) AS avg_degree
FROM degrees"""

DEGREE_DISTRIBUTION = f"""{_MEASURED}
SELECT direction, degree, count(*) AS n_vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM v)
           AS share_at_least
FROM (SELECT unnest(['in', 'out', 'any']) AS direction,
             unnest([in_degree, out_degree, k]) AS degree FROM degrees)
GROUP BY direction, degree"""

FIT_DEGREE_POWER_LAW = f"""WITH
tally AS (
    SELECT *, sum(n_vertices) OVER (PARTITION BY direction ORDER BY degree DESC) AS n_at_least
    FROM ({DEGREE_DISTRIBUTION}) WHERE direction <> 'any' AND degree > 0),
fits AS (
    SELECT direction, c.degree AS min_degree, sum(x.n_vertices)::BIGINT AS n_tail,
           1 + sum(x.n_vertices) / sum(x.n_vertices * ln(x.degree / (c.degree - 0.5))) AS alpha
    FROM tally c JOIN tally x USING (direction) WHERE x.degree >= c.degree
    GROUP BY ALL HAVING n_tail >= 50)
SELECT direction, min_degree, n_tail, alpha,
       max(abs(n_at_least / n_tail - pow((degree - 0.5) / (min_degree - 0.5), 1 - alpha)))
           AS ks_distance
FROM fits JOIN tally USING (direction) WHERE degree >= min_degree
GROUP BY direction, min_degree, n_tail, alpha
QUALIFY row_number() OVER (PARTITION BY direction ORDER BY ks_distance, min_degree) = 1"""

DEGREE_PROFILES = f"""{_MEASURED},
pairs AS (
    SELECT a.id, x.k AS own, y.k AS theirs
    FROM adjacent a JOIN degrees x ON x.id = a.id JOIN degrees y ON y.id = a.other)
SELECT k AS n_of_neighbors, count(*) AS n_vertices, avg(coefficient) AS avg_clustering,
       avg(mean_degree) AS avg_neighbor_degree,
       (SELECT count(*) FROM pairs WHERE least(own, theirs) > c.k)
           / (SELECT nullif(count(*) * (count(*) - 1), 0) FROM degrees d WHERE d.k > c.k)
           AS rich_club
FROM clustering c JOIN (SELECT id, avg(theirs) AS mean_degree FROM pairs GROUP BY id) USING (id)
GROUP BY k"""

NEIGHBORHOOD_OUTLIERS = f"""{_MEASURED},
egos AS (SELECT id, k, in_degree + out_degree + t AS ego_edges FROM clustering WHERE k > 1)
SELECT id, k AS n_of_neighbors, ego_edges,
       CASE WHEN min(k) OVER () < max(k) OVER () THEN exp(
           regr_intercept(ln(ego_edges), ln(k)) OVER ()
           + regr_slope(ln(ego_edges), ln(k)) OVER () * ln(k)) END AS expected_edges,
       ego_edges / expected_edges AS edge_ratio
FROM egos"""

EDGE_DEGREES = f"{_MEASURED} SELECT * EXCLUDE (g) FROM edge_degrees"

EDGE_EXCESS_DEGREES = (
    f"{_MEASURED} SELECT src, dst, excess_in, excess_out FROM edge_degrees"
)

ASSORTATIVITY = f"""{_MEASURED}
SELECT nullif(corr(excess_in, excess_out), 'NaN') AS assortativity FROM edge_degrees"""

DIRECTED_ASSORTATIVITY = f"""{_MEASURED}
SELECT unnest(['in', 'in', 'out', 'out']) AS src_kind,
       unnest(['in', 'out', 'in', 'out']) AS dst_kind,
       nullif(unnest([corr(src_in_degree, dst_in_degree), corr(src_in_degree, dst_out_degree),
                      corr(src_out_degree, dst_in_degree), corr(src_out_degree, dst_out_degree)]),
              'NaN') AS coefficient
FROM edge_degrees"""

ATTRIBUTE_ASSORTATIVITY = f"""{_MEASURED},
attributes(attribute) AS (VALUES ('partido'), ('cargo'), ('genero'), ('cod_cidade')),
pairs AS (
    FROM (SELECT unnest(['partido', 'cargo', 'genero', 'cod_cidade']) AS attribute,
                 unnest([s.partido, s.cargo, s.genero, s.cod_cidade::VARCHAR]) AS a,
                 unnest([d.partido, d.cargo, d.genero, d.cod_cidade::VARCHAR]) AS b
          FROM e JOIN people s ON s.id = src JOIN people d ON d.id = dst)
    WHERE a IS NOT NULL AND b IS NOT NULL),
endings AS (SELECT attribute, b AS a, count(*) AS n_ending FROM pairs GROUP BY ALL),
shares AS (
    SELECT attribute, count(a) AS n_edges, avg((a = b)::INT) AS same_share,
           avg(coalesce(n_ending, 0)) / nullif(count(a), 0) AS chance
    FROM attributes LEFT JOIN pairs USING (attribute) LEFT JOIN endings USING (attribute, a)
    GROUP BY attribute)
SELECT * EXCLUDE (chance), (same_share - chance) / nullif(1 - chance, 0) AS coefficient
FROM shares"""

NEIGHBORHOOD_EDGE_COUNTS = (
    f"{_MEASURED} SELECT id, t AS n_of_edges_in_neighborhood FROM clustering"
)

LOCAL_CLUSTERING = f"""{_MEASURED}
SELECT id, coefficient AS clustering_coefficient FROM clustering WHERE k > 1"""

AVERAGE_CLUSTERING = (
    f"{_MEASURED} SELECT avg(coefficient) AS avg_clustering FROM clustering"
)

TRIAD_CENSUS = f"""{_MEASURED},
shapes(triad_type, edges) AS (VALUES
    ('021D', 'BA BC'), ('021U', 'AB CB'), ('021C', 'AB BC'), ('111D', 'AB BA CB'),
    ('111U', 'AB BA BC'), ('030T', 'AB BC AC'), ('030C', 'AB BC CA'), ('201', 'AB BA BC CB'),
    ('120D', 'BA BC AC CA'), ('120U', 'AB CB AC CA'), ('120C', 'AB BC AC CA'),
    ('210', 'AB BC CB AC CA'), ('300', 'AB BA BC CB AC CA')),
ways AS (SELECT id, other, bool_or(gives) AS gives, NOT bool_and(gives) AS gets FROM sides
         GROUP BY ALL),
triples AS (
    SELECT list_sort([a.other, a.id, c.other]) AS members,
           concat_ws(' ', if(a.gets, 'AB', NULL), if(a.gives, 'BA', NULL), if(c.gives, 'BC', NULL),
                     if(c.gets, 'CB', NULL), if(x.gives, 'AC', NULL), if(x.gets, 'CA', NULL))
               AS edges
    FROM ways a JOIN ways c ON c.id = a.id AND c.other <> a.other
    LEFT JOIN ways x ON x.id = a.other AND x.other = c.other)
SELECT triad_type, count(DISTINCT members) AS n_triads
FROM shapes LEFT JOIN triples USING (edges) GROUP BY triad_type"""

WEEKLY_NETWORK_GROWTH = f"""WITH {DATED_DONATIONS},
gifts AS (SELECT src, dst, date_trunc('week', day)::DATE AS week FROM dated WHERE src <> dst),
e AS (SELECT DISTINCT g, src, dst FROM gifts JOIN (SELECT DISTINCT week AS g FROM gifts)
      ON week <= g),
v AS (SELECT g, src AS id FROM e UNION SELECT g, dst FROM e), {DEGREES},
ties AS (FROM adjacent WHERE id < other),
closed AS (
    SELECT a.g, count(*) AS n FROM ties a JOIN ties b ON b.g = a.g AND b.id = a.other
    JOIN ties c ON c.g = a.g AND c.id = a.id AND c.other = b.other GROUP BY a.g)
SELECT g AS week, count(*) AS n_vertices, sum(out_degree)::BIGINT AS n_edges, avg(k) AS avg_degree,
       coalesce(max(n), 0) AS n_triangles
FROM degrees LEFT JOIN closed USING (g) GROUP BY g"""
