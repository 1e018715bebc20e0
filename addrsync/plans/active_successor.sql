-- Each place object's active successor: itself if active, else the first active row reached along nextid.
WITH RECURSIVE r AS (SELECT id, any_value(objectid) AS objectid, any_value(nextid) AS nextid, bool_or(isactive) AS isactive FROM addr_obj GROUP BY id),
objs AS (SELECT objectid, bool_or(isactive) AS has_active, max(id) AS start FROM addr_obj GROUP BY objectid),
walk(objectid, cur, depth) AS (
  SELECT objectid, start, 0 FROM objs WHERE NOT has_active
  UNION ALL
  SELECT w.objectid, x.nextid, w.depth + 1 FROM walk w JOIN r x ON x.id = w.cur
  WHERE NOT x.isactive AND x.nextid IS NOT NULL AND x.nextid <> 0 AND x.nextid IN (SELECT id FROM r)
    AND w.depth < (SELECT count(*) FROM r)
),
hit AS (
  SELECT w.objectid, x.objectid AS active_objectid FROM walk w JOIN r x ON x.id = w.cur WHERE x.isactive
)
SELECT o.objectid, CASE WHEN o.has_active THEN o.objectid ELSE h.active_objectid END AS active_objectid
FROM objs o LEFT JOIN hit h ON h.objectid = o.objectid
