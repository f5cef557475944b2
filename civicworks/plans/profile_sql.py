"""Reference SQL (DuckDB dialect) for the profile jobs, over the landed tables as views.

Each constant is a complete query that computes the same rows as the job of the
same name; tests run both and compare.
"""

# Current contracts: latest landed version per contractId; documents without an id count alone.
CURRENT_CONTRACTS = """
WITH parsed AS (
  SELECT doc_id, landed_at, try_cast(body AS JSON) AS j FROM detail_docs
), docs AS (
  SELECT doc_id, landed_at, j->'data' AS d FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j->'data') = 'OBJECT'
), ranked AS (
  SELECT doc_id, d, d->>'contractId' AS cid,
         row_number() OVER (PARTITION BY coalesce('i:' || (d->>'contractId'), 'd:' || CAST(doc_id AS VARCHAR))
                            ORDER BY landed_at DESC, doc_id DESC) AS rn
  FROM docs
), contracts AS (
  SELECT doc_id, coalesce(cid, 'Unknown') AS contractId, d->>'description' AS description,
         d->>'infraType' AS infraType, d->>'infraYear' AS infraYear,
         d->'location'->>'region' AS region, d->'location'->>'province' AS province,
         CASE WHEN json_type(d->'components') = 'ARRAY' THEN d->'components' END AS components
  FROM ranked WHERE rn = 1
), comp_all AS (
  SELECT c.*, unnest(range(CAST(json_array_length(c.components) AS BIGINT))) AS pos FROM contracts c
  WHERE c.components IS NOT NULL
), comps AS (
  SELECT doc_id, contractId, CAST(pos AS INTEGER) AS pos, components->CAST(pos AS INTEGER) AS comp,
         (components->CAST(pos AS INTEGER))->>'typeOfWork' AS typeOfWork,
         infraType, infraYear, region, province, description
  FROM comp_all
  WHERE coalesce((components->CAST(pos AS INTEGER))->>'typeOfWork', '') <> ''
)
"""

BY_INFRA_TYPE = CURRENT_CONTRACTS + """
, c AS (SELECT infraType, count(*) AS n FROM contracts WHERE coalesce(infraType, '') <> '' GROUP BY 1)
SELECT infraType, n, 100.0 * n / greatest((SELECT sum(n) FROM c), 1) AS pct FROM c
"""

BY_WORK_TYPE = CURRENT_CONTRACTS + """
, c AS (SELECT typeOfWork, count(*) AS n FROM comps GROUP BY 1)
SELECT typeOfWork, n, 100.0 * n / greatest((SELECT sum(n) FROM c), 1) AS pct FROM c
"""

BY_REGION = CURRENT_CONTRACTS + """
, c AS (SELECT region, count(*) AS n FROM contracts WHERE coalesce(region, '') <> '' GROUP BY 1)
SELECT region, n, 100.0 * n / greatest((SELECT sum(n) FROM c), 1) AS pct FROM c
"""

BY_PROVINCE = CURRENT_CONTRACTS + """
, c AS (SELECT province, count(*) AS n FROM contracts WHERE coalesce(province, '') <> '' GROUP BY 1)
SELECT * FROM (
  SELECT province, n, 100.0 * n / greatest((SELECT sum(n) FROM c), 1) AS pct,
         CAST(row_number() OVER (ORDER BY n DESC, province) AS INTEGER) AS rank FROM c)
WHERE rank <= 50
"""

BY_YEAR = CURRENT_CONTRACTS + """
, c AS (SELECT infraYear, count(*) AS n FROM contracts WHERE coalesce(infraYear, '') <> '' GROUP BY 1)
SELECT infraYear, n, 100.0 * n / greatest((SELECT sum(n) FROM c), 1) AS pct,
       CASE WHEN regexp_full_match(infraYear, '[0-9]+') THEN coalesce(try_cast(infraYear AS BIGINT), 0) ELSE 0 END AS year_order
FROM c
"""

INFRA_BY_WORK = CURRENT_CONTRACTS + """
SELECT infraType, typeOfWork, count(*) AS n FROM comps WHERE coalesce(infraType, '') <> '' GROUP BY 1, 2
"""


def _crosstab(rows: str, group: str, key: str) -> str:
    return CURRENT_CONTRACTS + f"""
, c AS (SELECT {group}, {key}, count(*) AS n FROM {rows}
        WHERE coalesce({group}, '') <> '' AND coalesce({key}, '') <> '' GROUP BY 1, 2)
SELECT {group}, {key}, n, 100.0 * n / greatest(sum(n) OVER (PARTITION BY {group}), 1) AS pct FROM c
"""


def _top_per_group(rows: str, group: str, key: str, k: int) -> str:
    return CURRENT_CONTRACTS + f"""
, c AS (SELECT {group}, {key}, count(*) AS n FROM {rows}
        WHERE coalesce({group}, '') <> '' AND coalesce({key}, '') <> '' GROUP BY 1, 2)
SELECT * FROM (
  SELECT {group}, {key}, n, 100.0 * n / greatest(sum(n) OVER (PARTITION BY {group}), 1) AS pct,
         CAST(row_number() OVER (PARTITION BY {group} ORDER BY n DESC, {key}) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY {group}) AS n_keys
  FROM c)
WHERE rank <= {k}
"""


REGION_BY_PROVINCE = _top_per_group("contracts", "region", "province", 20)
REGION_BY_INFRA = _crosstab("contracts", "region", "infraType")
REGION_BY_YEAR = _crosstab("contracts", "region", "infraYear")
YEAR_BY_INFRA = _crosstab("comps", "infraYear", "infraType")
YEAR_BY_WORK = _top_per_group("comps", "infraYear", "typeOfWork", 15)
YEAR_BY_REGION = _crosstab("contracts", "infraYear", "region")
YEAR_BY_PROVINCE = _top_per_group("contracts", "infraYear", "province", 10)

YEAR_INFRA_PIVOT = CURRENT_CONTRACTS + """
SELECT infraYear,
  count(*) FILTER (WHERE infraType = 'Roads') AS roads,
  count(*) FILTER (WHERE infraType = 'Buildings and Facilities') AS buildings_and_facilities,
  count(*) FILTER (WHERE infraType = 'Flood Control and Drainage') AS flood_control_and_drainage,
  count(*) FILTER (WHERE infraType = 'Bridges') AS bridges,
  count(*) FILTER (WHERE infraType = 'Water Provision and Storage') AS water_provision_and_storage,
  count(*) FILTER (WHERE infraType = 'Buildings') AS buildings,
  count(*) FILTER (WHERE infraType = 'Septage and Sewerage Plants') AS septage_and_sewerage_plants
FROM comps WHERE coalesce(infraYear, '') <> '' GROUP BY 1
"""

TOP_PAIRS = CURRENT_CONTRACTS + """
, c AS (SELECT infraType, typeOfWork, count(*) AS n FROM comps WHERE coalesce(infraType, '') <> '' GROUP BY 1, 2)
SELECT * FROM (SELECT infraType, typeOfWork, n,
  CAST(row_number() OVER (ORDER BY n DESC, infraType, typeOfWork) AS INTEGER) AS rank FROM c) WHERE rank <= 20
"""

TOP_INFRA_BY_REGION = CURRENT_CONTRACTS + """
, c AS (SELECT region, infraType, count(*) AS n FROM contracts
        WHERE coalesce(region, '') <> '' AND coalesce(infraType, '') <> '' GROUP BY 1, 2)
SELECT region, infraType, n, pct FROM (
  SELECT region, infraType, n, 100.0 * n / greatest(sum(n) OVER (PARTITION BY region), 1) AS pct,
         row_number() OVER (PARTITION BY region ORDER BY n DESC, infraType) AS rn FROM c)
WHERE rn = 1
"""

PEAK_YEAR_BY_REGION = CURRENT_CONTRACTS + """
, c AS (SELECT region, infraYear, count(*) AS n FROM contracts
        WHERE coalesce(region, '') <> '' AND coalesce(infraYear, '') <> '' GROUP BY 1, 2)
SELECT region, infraYear, n, pct FROM (
  SELECT region, infraYear, n, 100.0 * n / greatest(sum(n) OVER (PARTITION BY region), 1) AS pct,
         row_number() OVER (PARTITION BY region ORDER BY n DESC, infraYear) AS rn FROM c)
WHERE rn = 1
"""

TOP_INFRA_BY_YEAR = CURRENT_CONTRACTS + """
, c AS (SELECT infraYear, infraType, count(*) AS n FROM comps
        WHERE coalesce(infraYear, '') <> '' AND coalesce(infraType, '') <> '' GROUP BY 1, 2)
, lead AS (SELECT infraYear, infraType, n FROM (
  SELECT *, row_number() OVER (PARTITION BY infraYear ORDER BY n DESC, infraType) AS rn FROM c) WHERE rn = 1)
SELECT infraYear, infraType, n FROM lead
ORDER BY CASE WHEN regexp_full_match(infraYear, '[0-9]+') THEN coalesce(try_cast(infraYear AS BIGINT), 0) ELSE 0 END DESC,
         infraYear DESC
LIMIT 10
"""

COVERAGE_SUMMARY = CURRENT_CONTRACTS + """
, flags AS (
  SELECT coalesce(infraType, '') <> '' AS has_infra,
         coalesce(json_array_length(components), 0) > 0 AS has_components,
         EXISTS (SELECT 1 FROM comps x WHERE x.doc_id = contracts.doc_id) AS has_work,
         coalesce(region, '') <> '' AS has_region, coalesce(province, '') <> '' AS has_province,
         coalesce(infraYear, '') <> '' AS has_year
  FROM contracts
), agg AS (
  SELECT count(*) AS total, count(*) FILTER (has_infra) AS with_infra_type, count(*) FILTER (has_work) AS with_work_type,
         count(*) FILTER (has_components) AS with_components, count(*) FILTER (NOT has_infra) AS missing_infra_type,
         count(*) FILTER (NOT has_work) AS missing_work_type, count(*) FILTER (NOT has_region) AS missing_region,
         count(*) FILTER (NOT has_province) AS missing_province, count(*) FILTER (NOT has_year) AS missing_year
  FROM flags
)
SELECT 'total' AS metric, total AS n, 100.0 * total / greatest(total, 1) AS pct FROM agg
UNION ALL SELECT 'with_infra_type', with_infra_type, 100.0 * with_infra_type / greatest(total, 1) FROM agg
UNION ALL SELECT 'with_work_type', with_work_type, 100.0 * with_work_type / greatest(total, 1) FROM agg
UNION ALL SELECT 'with_components', with_components, 100.0 * with_components / greatest(total, 1) FROM agg
UNION ALL SELECT 'missing_infra_type', missing_infra_type, 100.0 * missing_infra_type / greatest(total, 1) FROM agg
UNION ALL SELECT 'missing_work_type', missing_work_type, 100.0 * missing_work_type / greatest(total, 1) FROM agg
UNION ALL SELECT 'missing_region', missing_region, 100.0 * missing_region / greatest(total, 1) FROM agg
UNION ALL SELECT 'missing_province', missing_province, 100.0 * missing_province / greatest(total, 1) FROM agg
UNION ALL SELECT 'missing_year', missing_year, 100.0 * missing_year / greatest(total, 1) FROM agg
"""

EXPLODE_COMPONENTS = CURRENT_CONTRACTS + """
SELECT contractId, pos, comp->>'componentId' AS componentId, typeOfWork,
       comp->>'infraType' AS component_infraType, comp->>'province' AS component_province,
       infraType, infraYear, region
FROM comps
"""

WORK_TO_INFRA = CURRENT_CONTRACTS + """
SELECT typeOfWork, list_sort(list_distinct(list(infraType) FILTER (WHERE coalesce(infraType, '') <> ''))) AS infraTypes
FROM comps GROUP BY 1
"""

CONTRACT_CARDINALITIES = CURRENT_CONTRACTS + """
SELECT 'infra_type' AS dimension, count(DISTINCT nullif(infraType, '')) AS n_distinct FROM contracts
UNION ALL SELECT 'region', count(DISTINCT nullif(region, '')) FROM contracts
UNION ALL SELECT 'province', count(DISTINCT nullif(province, '')) FROM contracts
UNION ALL SELECT 'year', count(DISTINCT nullif(infraYear, '')) FROM contracts
UNION ALL SELECT 'work_type', count(DISTINCT typeOfWork) FROM comps
UNION ALL SELECT 'infra_work_pair', count(DISTINCT (infraType, typeOfWork)) FROM comps WHERE coalesce(infraType, '') <> ''
UNION ALL SELECT 'infra_with_work', count(DISTINCT infraType) FROM comps WHERE coalesce(infraType, '') <> ''
"""

SAFE_NAMES = CURRENT_CONTRACTS + """
SELECT DISTINCT 'infra' AS kind, infraType AS value, regexp_replace(infraType, '[^\\p{L}\\p{Nd}_\\-]', '_', 'g') AS safe_name
FROM contracts WHERE coalesce(infraType, '') <> ''
UNION ALL
SELECT DISTINCT 'work', typeOfWork, substr(regexp_replace(typeOfWork, '[^\\p{L}\\p{Nd}_\\-]', '_', 'g'), 1, 100) FROM comps
"""

FIRST_COMPONENT_AND_WINNER = CURRENT_CONTRACTS + """
, w AS (SELECT doc_id, min(i) AS wi FROM (
    SELECT c.doc_id, unnest(range(CAST(json_array_length(d.b) AS BIGINT))) AS i, d.b FROM contracts c
    JOIN (SELECT doc_id, d->'bidders' AS b FROM ranked WHERE rn = 1) d USING (doc_id)
    WHERE json_type(d.b) = 'ARRAY') x
  WHERE CAST(b->CAST(i AS INTEGER)->>'isWinner' AS BOOLEAN) GROUP BY 1)
SELECT c.contractId,
  CASE WHEN json_array_length(c.components) > 0 THEN c.components->0->>'componentId' END AS component_id,
  CASE WHEN json_array_length(c.components) > 0 THEN c.components->0->>'description' END AS component_description,
  CASE WHEN json_array_length(c.components) > 0 THEN c.components->0->>'typeOfWork' END AS component_typeOfWork,
  CASE WHEN json_array_length(c.components) > 0 THEN c.components->0->>'region' END AS component_region,
  CASE WHEN json_array_length(c.components) > 0 THEN c.components->0->>'province' END AS component_province,
  coalesce(json_array_length(c.components), 0) AS components_count,
  coalesce(CASE WHEN json_type(r.d->'bidders') = 'ARRAY' THEN json_array_length(r.d->'bidders') END, 0) AS bidders_count,
  coalesce(CASE WHEN json_type(r.d->'coordinates') = 'ARRAY' THEN json_array_length(r.d->'coordinates') END, 0) AS coordinates_count,
  r.d->'bidders'->CAST(w.wi AS INTEGER)->>'name' AS winner_name,
  r.d->'bidders'->CAST(w.wi AS INTEGER)->>'pcabId' AS winner_pcabId
FROM contracts c JOIN ranked r ON r.doc_id = c.doc_id AND r.rn = 1 LEFT JOIN w ON w.doc_id = c.doc_id
"""
