-- Rows per (table, region) of the regional tables after dropping region 1.
SELECT t AS "table", region, count(*) AS rows FROM (
  SELECT 'reestr_objects' AS t, region FROM reestr_objects UNION ALL SELECT 'adm_hierarchy', region FROM adm_hierarchy
  UNION ALL SELECT 'addr_obj', region FROM addr_obj UNION ALL SELECT 'houses', region FROM houses
  UNION ALL SELECT 'apartments', region FROM apartments UNION ALL SELECT 'units', region FROM units
  UNION ALL SELECT 'houses_params', region FROM houses_params
) WHERE region <> 1 GROUP BY t, region
