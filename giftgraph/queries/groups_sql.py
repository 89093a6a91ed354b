"""SQL definitions of the connected component and community detection queries."""

from giftgraph.queries.election_sql import (
    COMMUNITIES,
    DEGREES,
    INDUCED_EDGES,
    ALL_CITY_GRAPHS,
    LABELS,
    LINKS,
    NETWORK,
    SINGLE_CITY_GRAPH,
    POLITICIANS,
    STRONG,
    WEAK,
)

_COMPONENTS = f"""{DEGREES}, {WEAK}, {STRONG},
components AS (
    SELECT 'weak' AS kind, id, component FROM weak
    UNION ALL SELECT 'strong', id, component FROM strong),
largest AS (
    SELECT kind, component, count(*) AS size,
           100 * count(*) / (SELECT count(*) FROM v) AS coverage_pct
    FROM components GROUP BY kind, component
    QUALIFY row_number() OVER (PARTITION BY kind ORDER BY size DESC, component) = 1)"""
_CONNECTED = f"WITH RECURSIVE {NETWORK}, {_COMPONENTS}"
_COMMUNITIES = f"{DEGREES}, {LABELS}, {COMMUNITIES}"

WEAK_COMPONENTS = f"{_CONNECTED} SELECT id, component FROM weak"

STRONG_COMPONENTS = f"{_CONNECTED} SELECT id, component FROM strong"

COMPONENT_SIZES = f"""{_CONNECTED},
inside AS (
    SELECT s.kind, s.component, count(*) AS n FROM e JOIN components s ON s.id = src
    JOIN components d ON d.id = dst AND d.kind = s.kind AND d.component = s.component GROUP BY ALL)
SELECT kind, component, count(*) AS size, coalesce(max(n), 0) AS n_edges
FROM components LEFT JOIN inside USING (kind, component) GROUP BY kind, component"""

LARGEST_COMPONENTS = (
    f"WITH RECURSIVE {POLITICIANS}, {_COMPONENTS} SELECT * FROM largest"
)

LARGEST_WEAK_COMPONENT = (
    f"{_CONNECTED} SELECT component, size FROM largest WHERE kind = 'weak'"
)

LARGEST_STRONG_COMPONENT = (
    f"{_CONNECTED} SELECT component, size FROM largest WHERE kind = 'strong'"
)

WEAK_COVERAGE = f"""{_CONNECTED}
SELECT max(coverage_pct) AS largest_wcc_pct FROM largest WHERE kind = 'weak'"""

STRONG_COVERAGE = f"""{_CONNECTED}
SELECT max(coverage_pct) AS largest_scc_pct FROM largest WHERE kind = 'strong'"""

BOW_TIE_REGIONS = f"""{_CONNECTED},
core AS (SELECT id FROM components JOIN largest USING (kind, component) WHERE kind = 'strong'),
feeding(id) AS (FROM core UNION SELECT src FROM feeding JOIN e ON dst = id),
fed(id) AS (FROM core UNION SELECT dst FROM fed JOIN e ON src = id),
touching(id) AS (FROM core UNION SELECT other FROM touching JOIN adjacent USING (id))
SELECT id, CASE WHEN id IN (FROM core) THEN 'core' WHEN id IN (FROM feeding) THEN 'in'
                WHEN id IN (FROM fed) THEN 'out' WHEN id IN (FROM touching) THEN 'attached'
                ELSE 'apart' END AS region
FROM v"""

HUB_REMOVAL_COVERAGE = f"""WITH RECURSIVE {LINKS},
ranking AS (
    WITH {NETWORK}, {DEGREES}
    SELECT id, row_number() OVER (ORDER BY k DESC, id) AS place, count(*) OVER () AS n FROM degrees),
scenarios(g) AS (VALUES (0::BIGINT), (1), (10), (50)),
v AS (SELECT g, id FROM ranking JOIN scenarios ON place > ceil(n * g / 1000)),
{INDUCED_EDGES}, {DEGREES}, {WEAK}
SELECT g AS removed_per_mille, coalesce(sum(size), 0)::BIGINT AS n_vertices,
       (SELECT count(*) FROM e WHERE e.g = scenarios.g) AS n_edges, count(size) AS n_components,
       100 * max(size) / (SELECT count(*) FROM ranking) AS largest_wcc_pct
FROM scenarios LEFT JOIN (SELECT g, count(*) AS size FROM weak GROUP BY g, component) USING (g)
GROUP BY g"""

LABEL_PROPAGATION = (
    f"WITH RECURSIVE {NETWORK}, {_COMMUNITIES} SELECT id, label FROM labelled"
)

SPREAD_PARTY_LABELS = f"""WITH RECURSIVE {NETWORK}, {DEGREES},
spread(id, partido, hops) USING KEY (id) AS (
    SELECT id, partido, 0::BIGINT FROM v WHERE partido IS NOT NULL
    UNION ALL
    SELECT other, first(partido ORDER BY n DESC, partido), max(hops) + 1
    FROM (SELECT other, partido, count(*) AS n, max(hops) AS hops
          FROM recurring.spread JOIN adjacent USING (id)
          WHERE other NOT IN (SELECT id FROM recurring.spread) GROUP BY ALL)
    GROUP BY other)
SELECT id, spread.partido, hops FROM v LEFT JOIN spread USING (id)"""

COMMUNITY_MEMBERS = f"""WITH RECURSIVE {SINGLE_CITY_GRAPH}, {_COMMUNITIES}
SELECT label, members FROM communities"""

COMMUNITY_DOMINANT = f"""WITH RECURSIVE {SINGLE_CITY_GRAPH}, {_COMMUNITIES}
SELECT label, partido, ocorrencias, tamanho FROM communities"""

CITY_COMMUNITY_DOMINANT = f"""WITH RECURSIVE {ALL_CITY_GRAPHS}, {_COMMUNITIES}
SELECT g AS cod_cidade, label, partido, ocorrencias, tamanho FROM communities"""

_FLOWS = """flows AS (
    SELECT s.label AS src_label, d.label AS dst_label, count(*) AS n_edges,
           sum(valor)::DECIMAL(28, 2) AS valor
    FROM e JOIN labelled s ON s.id = src JOIN labelled d ON d.id = dst GROUP BY ALL)"""

COMMUNITY_MONEY_FLOWS = (
    f"WITH RECURSIVE {SINGLE_CITY_GRAPH}, {_COMMUNITIES}, {_FLOWS} SELECT * FROM flows"
)

COMMUNITY_QUALITY = f"""WITH RECURSIVE {NETWORK}, {_COMMUNITIES}, {_FLOWS},
counts AS (
    SELECT label, sum(size)::BIGINT AS size, sum(inside)::BIGINT AS inner_edges,
           sum(cut)::BIGINT AS cut_edges, 2 * inner_edges + cut_edges AS vol,
           (SELECT nullif(count(*), 0) FROM e) AS m
    FROM (SELECT label, 1 AS size, 0 AS inside, 0 AS cut FROM labelled
          UNION ALL SELECT src_label, 0, n_edges, 0 FROM flows WHERE src_label = dst_label
          UNION ALL SELECT unnest([src_label, dst_label]), 0, 0, n_edges FROM flows
                    WHERE src_label <> dst_label)
    GROUP BY label)
SELECT * EXCLUDE (vol, m), cut_edges / nullif(least(vol, 2 * m - vol), 0) AS conductance,
       inner_edges / m - pow(vol / (2 * m), 2) AS modularity_term
FROM counts"""

COMMUNITY_PARTY_AGREEMENT = f"""WITH RECURSIVE {NETWORK}, {_COMMUNITIES},
kept AS (
    SELECT count(*) OVER (PARTITION BY label) / count(*) OVER () AS p_label,
           count(*) OVER (PARTITION BY party) / count(*) OVER () AS p_party,
           count(*) OVER (PARTITION BY label, party) / count(*) OVER () AS p_both
    FROM (SELECT label, unnest(members) AS party FROM communities))
SELECT count(*) AS n_members, (SELECT count(*) FROM communities) AS n_communities,
       (SELECT sum(ocorrencias) FROM communities) / count(*) AS purity,
       avg(ln(p_both / p_label / p_party)) / nullif(avg(-ln(p_label * p_party)) / 2, 0) AS nmi
FROM kept"""
