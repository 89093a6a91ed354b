"""SQL definitions of the exact queries on donation amounts and donors."""

from giftgraph.queries.election_sql import LINKS, PEOPLE, RAW_LINES

PARTY_MONEY_FLOWS = f"""WITH {PEOPLE}
SELECT s.partido AS src_partido, d.partido AS dst_partido, count(*) AS n_donations,
       count(DISTINCT (src, dst)) AS n_edges, sum(valor)::DECIMAL(28, 2) AS valor
FROM donations JOIN people s ON s.id = src JOIN people d ON d.id = dst
WHERE src <> dst GROUP BY ALL"""

CANDIDATE_FUNDING_SOURCES = f"""WITH {PEOPLE},
received AS (
    SELECT dst AS id, sum(valor) FILTER (src = dst) AS from_self,
           sum(valor) FILTER (src <> dst AND seq IS NOT NULL) AS from_candidates,
           sum(valor) FILTER (src <> dst AND seq IS NULL) AS from_outsiders,
           sum(valor) FILTER (src IS NULL) AS from_unknown
    FROM donations LEFT JOIN people ON id = src GROUP BY dst),
given AS (SELECT src AS id, sum(valor) AS given_away FROM donations WHERE src <> dst GROUP BY src)
SELECT id, coalesce(COLUMNS('from_.*|given_away'), 0)::DECIMAL(28, 2)
FROM people LEFT JOIN received USING (id) LEFT JOIN given USING (id)"""

TOP_DONORS = f"""WITH {LINKS}
SELECT dst, row_number() OVER (PARTITION BY dst ORDER BY valor DESC, src) AS donor_rank,
       src, valor, valor / sum(valor) OVER (PARTITION BY dst) AS share
FROM links WHERE valor > 0 QUALIFY donor_rank <= 3"""

DONATION_CYCLES = f"""WITH {LINKS},
cycles(members, amounts) AS (
    SELECT [a.src, a.dst], [a.valor, b.valor]
    FROM links a JOIN links b ON b.src = a.dst AND b.dst = a.src WHERE a.src < a.dst
    UNION ALL
    SELECT [a.src, b.src, c.src], [a.valor, b.valor, c.valor]
    FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = b.dst AND c.dst = a.src
    WHERE a.src < least(b.src, c.src))
SELECT members, if(list_count(amounts) = len(amounts), list_min(amounts), NULL) AS valor
FROM cycles"""

_OVERLAPS = f"""WITH {LINKS},
gifts AS (SELECT src, dst, count(*) OVER (PARTITION BY dst) AS n FROM links),
common AS (
    SELECT a.dst AS id_a, b.dst AS id_b, count(*) AS n_shared,
           count(*) / (a.n + b.n - count(*)) AS jaccard, least(a.n, b.n) AS fewer_donors
    FROM gifts a JOIN gifts b ON b.src = a.src AND a.dst < b.dst GROUP BY a.dst, b.dst, a.n, b.n)"""

SHARED_DONOR_PAIRS = f"""{_OVERLAPS}
SELECT id_a, id_b, n_shared, jaccard FROM common WHERE n_shared >= 3"""

SIMILAR_RECIPIENTS = f"""{_OVERLAPS}
SELECT id_a, id_b, jaccard FROM common WHERE fewer_donors >= 5 AND jaccard >= 0.5"""

MONEY_BACKBONE = f"""WITH {LINKS}
SELECT src, dst, valor,
       pow(1 - valor / sum(valor) OVER giver, count(*) OVER giver - 1) < 0.050000001 AS for_src,
       pow(1 - valor / sum(valor) OVER recipient, count(*) OVER recipient - 1) < 0.050000001 AS for_dst
FROM links WHERE valor > 0 WINDOW giver AS (PARTITION BY src), recipient AS (PARTITION BY dst)
QUALIFY for_src OR for_dst"""

TRACE_MONEY_ORIGINS = f"""WITH RECURSIVE {PEOPLE},
gifts AS (SELECT src, dst, sum(valor) AS valor FROM donations WHERE src <> dst AND valor > 0 GROUP BY ALL),
accounts AS (
    SELECT id, sum(given) AS given, sum(received) AS received
    FROM (SELECT src AS id, valor AS given, 0 AS received FROM gifts UNION ALL SELECT dst, 0, valor FROM gifts)
    GROUP BY id),
waves(id, origin_partido, valor, hops) AS (
    SELECT id, partido, (given - received)::DOUBLE, 0
    FROM accounts LEFT JOIN people USING (id) WHERE given > received
    UNION ALL
    SELECT dst, origin_partido, sum(w.valor * gifts.valor / greatest(given, received)), hops + 1
    FROM waves w JOIN accounts USING (id) JOIN gifts ON src = id WHERE hops < 20
    GROUP BY dst, origin_partido, hops)
SELECT id, origin_partido, sum(valor) AS valor FROM waves WHERE hops > 0 GROUP BY ALL"""

COMPARE_ELECTIONS = f"""WITH {PEOPLE}, {LINKS}, {RAW_LINES},
earlier AS (
    SELECT id, first(partido ORDER BY nome NULLS FIRST, partido NULLS FIRST) AS partido_before
    FROM file_candidates GROUP BY id),
earlier_links AS (SELECT DISTINCT src, dst FROM file_donations WHERE src <> dst)
SELECT id, partido_before, partido AS partido_now,
       (SELECT count(*) FROM earlier_links WHERE dst = id) AS donors_before,
       (SELECT count(*) FROM links WHERE dst = id) AS donors_now,
       (SELECT count(*) FROM links JOIN earlier_links USING (src, dst) WHERE dst = id)
           AS donors_kept
FROM earlier JOIN people USING (id)"""
