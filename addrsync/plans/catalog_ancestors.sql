-- Objects above active seed territories through valid parents, minus every catalog entry.
WITH RECURSIVE act AS (SELECT DISTINCT objectid FROM reestr_objects WHERE isactive),
edged AS (SELECT DISTINCT objectid FROM adm_hierarchy WHERE isactive),
seeds AS (
  SELECT DISTINCT objectid FROM seed_catalog WHERE is_active AND objectid IN (SELECT objectid FROM act)
    AND objectid IN (SELECT objectid FROM edged)
),
up(objectid) AS (
  SELECT objectid FROM seeds
  UNION
  SELECT e.parentobjid FROM up u JOIN adm_hierarchy e ON e.objectid = u.objectid AND e.isactive
  WHERE e.parentobjid IN (SELECT objectid FROM act) AND e.parentobjid IN (SELECT objectid FROM edged)
)
SELECT objectid FROM up WHERE objectid NOT IN (SELECT objectid FROM seed_catalog)
