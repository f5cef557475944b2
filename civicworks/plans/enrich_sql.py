"""Reference SQL (DuckDB dialect) for the gazetteer hierarchy, over the landed tables as views."""

# Climb parent links up to ten steps; the nearest ancestor at each level names it.
GAZETTEER_HIERARCHY = """
WITH RECURSIVE g AS (
  SELECT psgc_id, name, type, parent_psgc_id, ord,
         CASE lower(type) WHEN 'barangay' THEN 'barangay' WHEN 'municipality' THEN 'municipality'
              WHEN 'city' THEN 'municipality' WHEN 'province' THEN 'province' WHEN 'region' THEN 'region' END AS lvl,
         CASE WHEN parent_psgc_id IS NULL OR parent_psgc_id = '' OR regexp_full_match(parent_psgc_id, '0+')
              THEN NULL ELSE parent_psgc_id END AS up
  FROM gazetteer
), first_entry AS (
  SELECT psgc_id, arg_min(name, ord) AS name, arg_min(lvl, ord) AS lvl, arg_min(up, ord) AS up
  FROM g GROUP BY psgc_id
), climb(psgc_code, step, cur, lvl, name) AS (
  SELECT psgc_id, 0, up, lvl, name FROM g
  UNION ALL
  SELECT c.psgc_code, c.step + 1, f.up, f.lvl, f.name
  FROM climb c JOIN first_entry f ON f.psgc_id = c.cur
  WHERE c.step < 10
)
SELECT g.psgc_id AS psgc_code,
       arg_min(c.name, c.step) FILTER (WHERE c.lvl = 'barangay') AS barangay_name,
       arg_min(c.name, c.step) FILTER (WHERE c.lvl = 'municipality') AS municipality_name,
       arg_min(c.name, c.step) FILTER (WHERE c.lvl = 'province') AS province_name,
       arg_min(c.name, c.step) FILTER (WHERE c.lvl = 'region') AS region_name,
       any_value(g.type) AS location_type
FROM g JOIN climb c ON c.psgc_code = g.psgc_id
GROUP BY g.psgc_id
"""
