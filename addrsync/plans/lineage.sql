-- Root-to-object chains of valid objects, walked bottom-up; walks past 200 steps are cycles.
WITH RECURSIVE
reg AS (
  SELECT objectid, max(levelid) AS levelid FROM reestr_objects WHERE isactive GROUP BY objectid
),
edge AS (
  SELECT objectid, parentobjid, path FROM adm_hierarchy WHERE isactive
  QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC) = 1
),
valid AS (
  SELECT reg.objectid, reg.levelid, edge.parentobjid FROM reg JOIN edge ON edge.objectid = reg.objectid
),
up(objectid, node, depth) AS (
  SELECT objectid, objectid, 1 FROM valid
  UNION ALL
  SELECT u.objectid, p.objectid, u.depth + 1
  FROM up u JOIN valid c ON c.objectid = u.node JOIN valid p ON p.objectid = c.parentobjid
  WHERE c.parentobjid <> 0 AND u.depth <= 200
),
looped AS (SELECT objectid FROM up GROUP BY objectid HAVING max(depth) > 200),
chain AS (
  SELECT u.objectid, u.node, u.depth, v.levelid FROM up u JOIN valid v ON v.objectid = u.node
  WHERE u.objectid NOT IN (SELECT objectid FROM looped)
)
SELECT objectid, CAST(count(*) AS INTEGER) AS depth, list(node ORDER BY depth DESC) AS chain FROM chain GROUP BY objectid
