"""Reference SQL for the queries that validate and clean the raw tables."""

from giftgraph.queries.election_sql import (
    SINGLE_CITY_GRAPH,
    ALL_CITY_GRAPHS,
    LINKS,
    PEOPLE,
    POLITICIANS,
    RAW_LINES,
)

VALIDATE_RAW_FILES = f"WITH {RAW_LINES} SELECT * FROM faults"

GRAPH_INTEGRITY_REPORT = f"""WITH {PEOPLE}, {LINKS},
ids AS (
    SELECT count(*) AS n, count(DISTINCT (nome, partido)) AS kinds
    FROM candidates WHERE id IS NOT NULL GROUP BY id),
ends AS (
    SELECT (src IN (SELECT id FROM people))::INT + (dst IN (SELECT id FROM people))::INT AS n_known
    FROM links)
SELECT (SELECT count(*) FROM candidates) AS vertex_rows,
       (SELECT count(*) FROM candidates WHERE id IS NULL) AS null_id_rows,
       (SELECT count(*) FROM ids WHERE n > 1) AS repeated_ids,
       (SELECT count(*) FROM ids WHERE kinds > 1) AS conflicting_ids,
       count(*) AS edge_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS null_end_rows,
       count(*) FILTER (src = dst) AS loop_rows,
       (SELECT count(*) FROM links) AS n_edges,
       count(*) FILTER (src <> dst) - (SELECT count(*) FROM links) AS parallel_rows,
       (SELECT count(*) FROM ends WHERE n_known = 1) AS one_end_unknown,
       (SELECT count(*) FROM ends WHERE n_known = 0) AS both_ends_unknown,
       (SELECT count(*) FROM people WHERE id NOT IN (SELECT unnest([src, dst]) FROM links))
           AS isolated_ids
FROM donations"""

SELECT_SEEDS = "SELECT * FROM candidates WHERE cidade = 'CURITIBA' AND id IS NOT NULL"

DEDUPE_VERTICES = f"WITH {PEOPLE} SELECT id, nome, partido FROM people"

DROP_SELF_LOOPS = "SELECT * FROM donations WHERE src <> dst"

MERGE_PARALLEL_EDGES = f"WITH {LINKS} SELECT * FROM links"

BOUNDARY_VERTICES = f"""WITH {SINGLE_CITY_GRAPH}
SELECT id, role
FROM (SELECT src AS id, 'src' AS role FROM links JOIN seeds ON seeds.id = dst
      UNION SELECT dst, 'dst' FROM links JOIN seeds ON seeds.id = src)
ANTI JOIN seeds USING (id)"""

EXPAND_VERTICES = f"WITH {SINGLE_CITY_GRAPH} SELECT id, nome, partido FROM v"

INDUCED_EDGES = """SELECT * FROM donations
WHERE src IN (SELECT id FROM candidates) AND dst IN (SELECT id FROM candidates)"""

SIMPLE_EDGES = f"WITH {POLITICIANS} SELECT src, dst FROM e"

DROP_ISOLATED_VERTICES = f"""WITH {PEOPLE}, {LINKS}
SELECT id, nome, partido FROM people WHERE id IN (SELECT unnest([src, dst]) FROM links)"""

CLEAN_GRAPH = f"""WITH {SINGLE_CITY_GRAPH}
SELECT src, dst, valor, s.nome AS src_nome, s.partido AS src_partido,
       d.nome AS dst_nome, d.partido AS dst_partido
FROM e JOIN v s ON s.id = src JOIN v d ON d.id = dst"""

CITY_GRAPHS = f"WITH {ALL_CITY_GRAPHS} SELECT g AS cod_cidade, src, dst, valor FROM e"

MERGE_LATE_FILINGS = f"""WITH
early AS (FROM donations WHERE filed_at < TIMESTAMPTZ '2016-10-03 00:00:00+00'),
old AS (WITH donations AS (FROM early), {SINGLE_CITY_GRAPH} FROM e),
new AS (WITH {SINGLE_CITY_GRAPH} FROM e)
SELECT src, dst, if(old.g IS NULL, 'insert', 'update') AS change_type,
       old.valor AS old_valor, new.valor
FROM new LEFT JOIN old USING (src, dst)
WHERE old.g IS NULL OR old.valor IS DISTINCT FROM new.valor"""

EXPORT_DOT = rf"""WITH {SINGLE_CITY_GRAPH},
quoted AS (
    SELECT id, list_transform([id, nome], lambda text: '"' || replace(replace(replace(replace(
        text, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"') AS texts
    FROM v)
SELECT 0::BIGINT AS section, 'digraph "curitiba_full" {{' AS line
UNION ALL
SELECT 1, texts[1] || coalesce(' [label=' || texts[2] || ']', '')
FROM quoted WHERE id IN (SELECT unnest([src, dst]) FROM e)
UNION ALL
SELECT 2, s.texts[1] || ' -> ' || d.texts[1] || coalesce(' [label="' || valor || '"]', '')
FROM e JOIN quoted s ON s.id = src JOIN quoted d ON d.id = dst
UNION ALL
SELECT 3, '}}'"""
