-- Objects in active seed territories; a node without an active registry row cuts its subtree.
WITH RECURSIVE act AS (SELECT DISTINCT objectid FROM reestr_objects WHERE isactive),
seeds AS (
  SELECT DISTINCT objectid FROM seed_catalog WHERE is_active AND objectid IN (SELECT objectid FROM act)
    AND objectid IN (SELECT objectid FROM adm_hierarchy WHERE isactive)
),
down(objectid) AS (
  SELECT objectid FROM seeds
  UNION
  SELECT e.objectid FROM down d JOIN adm_hierarchy e ON e.parentobjid = d.objectid AND e.isactive
  WHERE e.objectid IN (SELECT objectid FROM act)
)
SELECT objectid FROM down
