-- Problems of active objects' hierarchy edges; cycles found by walking up past 200 steps.
WITH RECURSIVE objs AS (SELECT DISTINCT objectid FROM reestr_objects WHERE isactive),
act AS (SELECT * FROM adm_hierarchy WHERE isactive),
chosen AS (SELECT objectid, parentobjid FROM act QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC) = 1),
valid AS (SELECT objectid FROM objs WHERE objectid IN (SELECT objectid FROM act)),
walk(objectid, node, depth) AS (
  SELECT c.objectid, c.parentobjid, 1 FROM chosen c WHERE c.objectid IN (SELECT objectid FROM objs)
  UNION ALL
  SELECT w.objectid, c.parentobjid, w.depth + 1 FROM walk w JOIN chosen c ON c.objectid = w.node
  WHERE w.node <> 0 AND w.depth <= 200
)
SELECT objectid, 'no_active_edge' AS problem FROM objs WHERE objectid NOT IN (SELECT objectid FROM act)
UNION ALL
SELECT objectid, 'several_active_edges' FROM act WHERE objectid IN (SELECT objectid FROM objs)
  GROUP BY objectid HAVING count(DISTINCT id) > 1
UNION ALL
SELECT c.objectid, 'missing_parent' FROM chosen c
  WHERE c.objectid IN (SELECT objectid FROM objs) AND (c.parentobjid IS NULL OR c.parentobjid <> 0)
    AND c.parentobjid NOT IN (SELECT objectid FROM reestr_objects WHERE objectid IS NOT NULL)
UNION ALL
SELECT c.objectid, 'missing_parent' FROM chosen c
  WHERE c.objectid IN (SELECT objectid FROM objs) AND c.parentobjid IS NULL
UNION ALL
SELECT c.objectid, 'invalid_parent' FROM chosen c
  WHERE c.objectid IN (SELECT objectid FROM objs) AND c.parentobjid <> 0
    AND c.parentobjid IN (SELECT objectid FROM reestr_objects) AND c.parentobjid NOT IN (SELECT objectid FROM valid)
UNION ALL
SELECT DISTINCT objectid, 'cycle' FROM walk WHERE depth > 200
