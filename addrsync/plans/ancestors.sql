-- Each seed and everything above it through active edges with a parent above 0.
WITH RECURSIVE seeds AS (
  SELECT DISTINCT s.objectid FROM seed_catalog s WHERE s.objectid IN (SELECT objectid FROM reestr_objects WHERE isactive)
),
up(seed, objectid) AS (
  SELECT objectid, objectid FROM seeds
  UNION
  SELECT u.seed, e.parentobjid FROM up u JOIN adm_hierarchy e ON e.objectid = u.objectid AND e.isactive AND e.parentobjid > 0
)
SELECT seed, objectid FROM up
