-- Each seed and everything below it through active edges; only the seed must be registry-active.
WITH RECURSIVE seeds AS (
  SELECT DISTINCT s.objectid FROM seed_catalog s WHERE s.objectid IN (SELECT objectid FROM reestr_objects WHERE isactive)
),
down(seed, objectid) AS (
  SELECT objectid, objectid FROM seeds
  UNION
  SELECT d.seed, e.objectid FROM down d JOIN adm_hierarchy e ON e.parentobjid = d.objectid AND e.isactive
)
SELECT seed, objectid FROM down
