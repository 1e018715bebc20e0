-- Children and descendants of every valid object, over active edges to registry-active children.
WITH RECURSIVE reg AS (SELECT DISTINCT objectid, levelid FROM reestr_objects WHERE isactive),
valid AS (SELECT objectid, max(levelid) AS levelid FROM reg WHERE objectid IN (SELECT objectid FROM adm_hierarchy WHERE isactive) GROUP BY objectid),
step AS (
  SELECT DISTINCT parentobjid AS src, objectid AS dst FROM adm_hierarchy
  WHERE isactive AND objectid IN (SELECT objectid FROM reg)
),
down(seed, objectid) AS (
  SELECT objectid, objectid FROM valid
  UNION
  SELECT d.seed, s.dst FROM down d JOIN step s ON s.src = d.objectid
)
SELECT v.objectid, v.levelid,
  (SELECT count(DISTINCT s.dst) FROM step s WHERE s.src = v.objectid) AS n_children,
  (SELECT count(*) FROM down d WHERE d.seed = v.objectid AND d.objectid <> v.objectid) AS n_descendants
FROM valid v
