"""Reference SQL (DuckDB dialect) for the sampling job, over the landed tables as views."""

from civicworks.plans.profile_sql import CURRENT_CONTRACTS

WORK_TYPE_SAMPLES = CURRENT_CONTRACTS + """
, pairs AS (SELECT DISTINCT typeOfWork, contractId FROM comps)
, sampled AS (
  SELECT typeOfWork, contractId, CAST(row_number() OVER (PARTITION BY typeOfWork ORDER BY contractId) AS INTEGER) AS rank
  FROM pairs)
, category AS (
  SELECT typeOfWork, min(infraType) AS infraType FROM comps WHERE coalesce(infraType, '') <> '' GROUP BY 1)
SELECT r.typeOfWork, r.contractId, r.rank, c.infraType,
       regexp_replace(c.infraType, '[^\\p{L}\\p{Nd}_\\-]', '_', 'g') AS infra_dir,
       substr(regexp_replace(r.typeOfWork, '[^\\p{L}\\p{Nd}_\\-]', '_', 'g'), 1, 100) AS work_dir
FROM sampled r JOIN category c USING (typeOfWork)
WHERE r.rank <= 10
"""
