"""Shared common table expressions (CTEs) used to compose the reference SQL queries.

Each graph fragment defines ``v(g, id, nome, partido)`` and ``e(g, src, dst, valor)``, where ``g`` is
the graph id. The metric fragments operate on whichever graph fragment precedes them in a query.
"""

PEOPLE = """people AS (
    SELECT * FROM candidates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)"""

LINKS = """links AS (
    SELECT src, dst, sum(valor)::DECIMAL(28, 2) AS valor
    FROM donations WHERE src <> dst GROUP BY src, dst)"""

DATED_DONATIONS = """dated AS (
    SELECT *, try_strptime(data, '%d/%m/%Y')::DATE AS day FROM donations
    WHERE regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND data NOT LIKE '%/0000'
      AND try_strptime(data, '%d/%m/%Y') IS NOT NULL)"""

NETWORK = f"""{PEOPLE}, {LINKS},
e AS (SELECT 0 AS g, * FROM links),
v AS (
    SELECT 0 AS g, id, nome, partido
    FROM (SELECT src AS id FROM links UNION SELECT dst FROM links UNION SELECT id FROM people)
    LEFT JOIN people USING (id))"""

INDUCED_EDGES = """e AS (
    SELECT s.g, links.* FROM links JOIN v s ON s.id = src JOIN v d ON d.id = dst AND d.g = s.g)"""

POLITICIANS = f"""{PEOPLE}, {LINKS},
v AS (SELECT 0 AS g, id, nome, partido FROM people), {INDUCED_EDGES}"""

PARTY_GRAPHS = f"""{PEOPLE}, {LINKS},
v AS (SELECT partido AS g, id, nome, partido FROM people WHERE partido IS NOT NULL),
{INDUCED_EDGES}"""

SEED_NEIGHBORHOODS = f"""{LINKS},
seeds AS (
    SELECT * FROM registered WHERE id IS NOT NULL AND g IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g, id ORDER BY seq) = 1),
v AS (
    SELECT g, id, nome, partido
    FROM (SELECT g, id FROM seeds
          UNION SELECT g, src FROM links JOIN seeds ON id = dst
          UNION SELECT g, dst FROM links JOIN seeds ON id = src)
    LEFT JOIN seeds USING (g, id)),
{INDUCED_EDGES}"""

SINGLE_CITY_GRAPH = f"""
registered AS (SELECT 0 AS g, * FROM candidates WHERE cidade = 'CURITIBA'), {SEED_NEIGHBORHOODS}"""

ALL_CITY_GRAPHS = (
    f"registered AS (SELECT cod_cidade AS g, * FROM candidates), {SEED_NEIGHBORHOODS}"
)

DEGREES = """
sides AS (
    SELECT g, src AS id, dst AS other, true AS gives FROM e
    UNION ALL SELECT g, dst, src, false FROM e),
adjacent AS (SELECT DISTINCT g, id, other FROM sides),
degrees AS (
    SELECT g, id, count(*) FILTER (NOT gives) AS in_degree, count(*) FILTER (gives) AS out_degree,
           count(DISTINCT other) AS k
    FROM v LEFT JOIN sides USING (g, id) GROUP BY g, id)"""

ENDPOINT_DEGREES = """edge_degrees AS (
    SELECT e.g, src, dst, s.in_degree AS src_in_degree, s.out_degree AS src_out_degree,
           d.in_degree AS dst_in_degree, d.out_degree AS dst_out_degree,
           greatest(s.in_degree - 1, 0) + greatest(d.in_degree - 1, 0) AS excess_in,
           greatest(s.out_degree - 1, 0) + greatest(d.out_degree - 1, 0) AS excess_out
    FROM e JOIN degrees s ON s.g = e.g AND s.id = src JOIN degrees d ON d.g = e.g AND d.id = dst)"""

CLUSTERING = """
inner_edges AS (
    SELECT e.g, a.id, count(*) AS t
    FROM e JOIN adjacent a ON a.g = e.g AND a.other = src
    JOIN adjacent b ON b.g = e.g AND b.other = dst AND b.id = a.id GROUP BY ALL),
clustering AS (
    SELECT degrees.*, coalesce(t, 0) AS t, coalesce(t, 0) / nullif(k * (k - 1), 0) AS coefficient
    FROM degrees LEFT JOIN inner_edges USING (g, id))"""

SAMPLED_LANDMARKS = """landmarks AS (
    SELECT g, id FROM v
    QUALIFY ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT * count(*) OVER (PARTITION BY g)
            < 400 * 4294967296)"""

WATCHLIST_LANDMARKS = (
    "landmarks AS (SELECT g, id FROM v SEMI JOIN watchlist USING (id))"
)

DISTANCES = """distances(g, id, landmark, distance) USING KEY (g, id, landmark) AS (
    SELECT g, id, id, 0::BIGINT FROM landmarks
    UNION ALL
    SELECT DISTINCT d.g, e.src, d.landmark, d.distance + 1
    FROM distances d JOIN e ON e.g = d.g AND e.dst = d.id
    ANTI JOIN recurring.distances r ON r.g = d.g AND r.id = e.src AND r.landmark = d.landmark)"""

WEAK = """weak(g, id, component) USING KEY (g, id) AS (
    SELECT g, id, id FROM v
    UNION ALL
    SELECT w.g, a.other, min(w.component)
    FROM weak w JOIN adjacent a ON a.g = w.g AND a.id = w.id
    JOIN recurring.weak r ON r.g = w.g AND r.id = a.other
    WHERE w.component < r.component GROUP BY w.g, a.other)"""

# Compute the top hub's component separately to keep the transitive closure of the remaining vertices small.
STRONG = """
busiest AS (SELECT g, arg_max(id, (in_degree * out_degree, id)) AS id FROM degrees GROUP BY g),
below(g, id) AS (FROM busiest UNION SELECT g, dst FROM below JOIN e USING (g) WHERE src = id),
above(g, id) AS (FROM busiest UNION SELECT g, src FROM above JOIN e USING (g) WHERE dst = id),
giant AS (SELECT *, min(id) OVER (PARTITION BY g) AS other FROM (FROM below INTERSECT FROM above)),
outside AS MATERIALIZED (FROM e ANTI JOIN giant ON giant.g = e.g AND giant.id = dst),
reaches(g, id, other) AS (
    SELECT g, dst, dst FROM outside
    UNION SELECT g, id, dst FROM reaches JOIN outside USING (g) WHERE src = other),
mutual AS (FROM giant UNION ALL (FROM reaches INTERSECT SELECT g, other, id FROM reaches)),
strong AS (
    SELECT g, id, coalesce(min(other), id) AS component
    FROM v LEFT JOIN mutual USING (g, id) GROUP BY g, id)"""

LABELS = """
votes(g, id, label, step) AS (
    SELECT g, id, id, 0 FROM v
    UNION ALL
    SELECT g, other, first(label ORDER BY n DESC, label), step + 1
    FROM (SELECT g, other, label, step, count(*) AS n
          FROM votes JOIN sides USING (g, id) WHERE step < 20 GROUP BY ALL)
    GROUP BY g, other, step),
labelled AS (
    SELECT g, id, partido, coalesce(label, id) AS label
    FROM v LEFT JOIN (FROM votes WHERE step = 20) USING (g, id))"""

COMMUNITIES = """communities AS (
    SELECT g, label, list(partido ORDER BY partido) AS members,
           first(partido ORDER BY n DESC, partido) AS partido,
           max(n) AS ocorrencias, count(*) AS tamanho
    FROM (SELECT *, count(*) OVER (PARTITION BY g, label, partido) AS n
          FROM labelled WHERE partido IS NOT NULL)
    GROUP BY g, label HAVING count(*) > 1)"""

SUMMARY = f"""
{DEGREES}, {ENDPOINT_DEGREES}, {CLUSTERING}, {SAMPLED_LANDMARKS}, {DISTANCES}, {WEAK}, {STRONG},
summary AS (
    SELECT g, count(*) AS n_vertices, sum(out_degree)::BIGINT AS n_edges, avg(k) AS avg_degree,
           avg(coefficient) AS avg_clustering,
           (SELECT avg(distance) FROM distances d WHERE d.g = c.g AND distance > 0)
               AS avg_path_length,
           (SELECT nullif(corr(excess_in, excess_out), 'NaN') FROM edge_degrees x WHERE x.g = c.g)
               AS assortativity,
           100 * max(strong_size) / count(*) AS largest_scc_pct,
           100 * max(weak_size) / count(*) AS largest_wcc_pct
    FROM clustering c
    JOIN (SELECT g, id, count(*) OVER (PARTITION BY g, component) AS weak_size FROM weak)
        USING (g, id)
    JOIN (SELECT g, id, count(*) OVER (PARTITION BY g, component) AS strong_size FROM strong)
        USING (g, id)
    GROUP BY g)"""

RAW_LINES = r"""
raw_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(';' || line, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1),
        lambda text: nullif(if(text LIKE '"%',
            replace(regexp_replace(text, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), text), '')) AS f
    FROM (SELECT 'candidate_lines' AS source, * FROM candidate_lines
          UNION ALL SELECT 'donation_lines', * FROM donation_lines)),
number_fields(source, field_position, pattern) AS (VALUES
    ('candidate_lines', 6, '[0-9]{1,18}'), ('candidate_lines', 12, '[0-9]{1,18}'),
    ('candidate_lines', 43, '[0-9]{1,18}'), ('donation_lines', 6, '[0-9]{1,18}'),
    ('donation_lines', 25, '[0-9]{1,15}([.,][0-9]+)?')),
faults AS (
    SELECT source, line_id, file_name, line, field_position::BIGINT AS field_position,
           if(f[field_position + 1] IS NULL, 'missing', 'malformed') AS reason
    FROM raw_lines JOIN number_fields USING (source)
    WHERE NOT regexp_full_match(coalesce(f[field_position + 1], ''), ' *[+-]?' || pattern || ' *')
    QUALIFY row_number() OVER (PARTITION BY source, line_id ORDER BY field_position) = 1),
good_lines AS (FROM raw_lines ANTI JOIN faults USING (source, line_id)),
file_candidates AS (
    SELECT nullif(f[14], '#NULO') AS id, f[11] AS nome, f[19] AS partido,
           try_cast(f[7] AS BIGINT) AS cod_cidade, f[8] AS cidade, f[10] AS cargo,
           try_cast(f[13] AS BIGINT) AS num_cand, f[27] AS nasc, f[31] AS genero,
           try_cast(f[44] AS BIGINT) AS cod_status, f[45] AS status, file_name, line_id
    FROM good_lines WHERE source = 'candidate_lines'),
file_donations AS (
    SELECT f[15] AS num_recibo, nullif(f[17], '#NULO') AS src, nullif(f[13], '#NULO') AS dst,
           f[18] AS nome_doador, try_cast(f[7] AS BIGINT) AS cod_cidade,
           try_cast(replace(f[26], ',', '.') AS DECIMAL(18, 2)) AS valor, f[3] AS data,
           f[30] AS descricao, line_id
    FROM good_lines WHERE source = 'donation_lines')"""
