"""SQL definitions of the report queries."""

from giftgraph.queries.election_sql import (
    ALL_CITY_GRAPHS,
    LABELS,
    SINGLE_CITY_GRAPH,
    PARTY_GRAPHS,
    SUMMARY,
)

NETWORK_SUMMARY = f"""WITH RECURSIVE {SINGLE_CITY_GRAPH}, {SUMMARY}
SELECT coalesce(max(COLUMNS('^n_')), 0), max(COLUMNS(* EXCLUDE (g, n_vertices, n_edges)))
FROM summary"""

CITY_NETWORK_SUMMARIES = f"""WITH RECURSIVE {ALL_CITY_GRAPHS}, {SUMMARY}
SELECT g AS cod_cidade, * EXCLUDE (g) FROM summary"""

NULL_MODEL_COMPARISON = f"""WITH
city_vertices AS (WITH {SINGLE_CITY_GRAPH} SELECT id, nome, partido FROM v),
city_edges AS (WITH {SINGLE_CITY_GRAPH} SELECT src, dst FROM e),
places AS (
    SELECT range AS g, src, dst, row_number() OVER (PARTITION BY g ORDER BY src, dst) AS place,
           row_number() OVER (
               PARTITION BY g ORDER BY if(g > 0, md5(concat_ws(':', g, src, dst)), ''), src, dst) AS shuffled
    FROM city_edges, range(6))
SELECT range AS trial, coalesce(COLUMNS('^n_'), 0), * EXCLUDE (range, g, n_vertices, n_edges)
FROM range(6) LEFT JOIN (
    WITH RECURSIVE v AS (SELECT range AS g, id, nome, partido FROM city_vertices, range(6)),
    e AS (SELECT DISTINCT a.g, a.src, b.dst
          FROM places a JOIN places b ON b.g = a.g AND b.shuffled = a.place WHERE a.src <> b.dst),
    {SUMMARY} FROM summary) ON g = range"""

PARTY_COHESION = f"""WITH RECURSIVE {PARTY_GRAPHS}, {SUMMARY}
SELECT g AS partido, n_vertices, n_edges, avg_degree, avg_clustering, largest_wcc_pct
FROM summary"""

VERTEX_PROFILE_TABLE = f"""WITH RECURSIVE {SINGLE_CITY_GRAPH}, {SUMMARY}, {LABELS}
SELECT id, id IN (SELECT id FROM seeds) AS is_seed, in_degree, out_degree, k AS n_of_neighbors,
       coefficient AS clustering_coefficient, weak.component AS weak_component,
       strong.component AS strong_component, label
FROM clustering JOIN weak USING (id) JOIN strong USING (id) JOIN labelled USING (id)"""
