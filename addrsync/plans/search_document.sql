-- Weighted tokens: own tokens, then each ancestor's, leaf first; a node without its own part ends the walk.
WITH RECURSIVE reg AS (SELECT objectid, max(levelid) AS levelid FROM reestr_objects WHERE isactive GROUP BY objectid),
edge AS (SELECT objectid, parentobjid FROM adm_hierarchy WHERE isactive QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC) = 1),
valid AS (SELECT reg.objectid, reg.levelid, edge.parentobjid FROM reg JOIN edge ON edge.objectid = reg.objectid),
pl AS (SELECT objectid, name AS t1 FROM addr_obj WHERE isactive QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, name DESC NULLS LAST) = 1),
hs AS (SELECT objectid, housenum AS t1, addnum1 AS t2, addnum2 AS t3 FROM houses WHERE isactive
       QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, housenum DESC NULLS LAST, addnum1 DESC NULLS LAST, addnum2 DESC NULLS LAST) = 1),
ap AS (SELECT objectid, number AS t1 FROM apartments WHERE isactive QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, number DESC NULLS LAST) = 1),
un AS (SELECT kind, objectid, number AS t1 FROM units WHERE isactive QUALIFY row_number() OVER (PARTITION BY kind, objectid ORDER BY id DESC, number DESC NULLS LAST) = 1),
own AS (
  SELECT v.objectid, v.parentobjid, v.levelid,
    CASE WHEN v.levelid BETWEEN 1 AND 8 THEN pl.t1 WHEN v.levelid = 10 THEN hs.t1
         WHEN v.levelid = 11 THEN ap.t1 WHEN v.levelid IN (9, 12, 17) THEN un.t1 END AS t1,
    CASE WHEN v.levelid = 10 THEN hs.t2 END AS t2, CASE WHEN v.levelid = 10 THEN hs.t3 END AS t3,
    CASE WHEN v.levelid BETWEEN 1 AND 8 THEN pl.objectid IS NOT NULL WHEN v.levelid = 10 THEN hs.objectid IS NOT NULL
         WHEN v.levelid = 11 THEN ap.objectid IS NOT NULL WHEN v.levelid IN (9, 12, 17) THEN un.objectid IS NOT NULL
         ELSE true END AS has_row
  FROM valid v
  LEFT JOIN pl ON pl.objectid = v.objectid LEFT JOIN hs ON hs.objectid = v.objectid LEFT JOIN ap ON ap.objectid = v.objectid
  LEFT JOIN un ON un.objectid = v.objectid
    AND un.kind = CASE v.levelid WHEN 9 THEN 'steads' WHEN 12 THEN 'rooms' WHEN 17 THEN 'carplaces' END
),
node AS (
  SELECT objectid, parentobjid, levelid,
    CASE WHEN levelid IN (1,2,3,4,5,6,7,8,9,10,11,12,17) THEN
      list_concat(coalesce(regexp_extract_all(lower(t1), '[\p{L}\p{N}]+'), []),
                  coalesce(regexp_extract_all(lower(t2), '[\p{L}\p{N}]+'), []),
                  coalesce(regexp_extract_all(lower(t3), '[\p{L}\p{N}]+'), []))
    ELSE [] END AS toks,
    CASE WHEN levelid IN (7, 8, 10) THEN 'A' WHEN levelid IN (11, 12) THEN 'B' WHEN levelid IN (5, 6, 9, 17) THEN 'C' ELSE 'D' END AS weight
  FROM own WHERE has_row AND NOT (levelid BETWEEN 1 AND 9 AND t1 IS NULL)
),
up(objectid, cur, depth) AS (
  SELECT objectid, objectid, 1 FROM node
  UNION ALL
  SELECT u.objectid, p.objectid, u.depth + 1 FROM up u JOIN node c ON c.objectid = u.cur JOIN node p ON p.objectid = c.parentobjid
  WHERE c.parentobjid <> 0 AND u.depth <= 200
),
-- Cycles are those of all valid objects, with or without an own part.
walk(objectid, cur, depth) AS (
  SELECT objectid, objectid, 1 FROM valid
  UNION ALL
  SELECT w.objectid, p.objectid, w.depth + 1 FROM walk w JOIN valid c ON c.objectid = w.cur JOIN valid p ON p.objectid = c.parentobjid
  WHERE c.parentobjid <> 0 AND w.depth <= 200
),
looped AS (SELECT objectid FROM walk GROUP BY objectid HAVING max(depth) > 200),
toks AS (
  SELECT u.objectid, u.depth, t.i, t.token, n.weight
  FROM up u JOIN node n ON n.objectid = u.cur,
  LATERAL (SELECT generate_subscripts(n.toks, 1) AS i, unnest(n.toks) AS token) t
  WHERE u.objectid NOT IN (SELECT objectid FROM looped)
)
SELECT objectid, CAST(row_number() OVER (PARTITION BY objectid ORDER BY depth, i) AS INTEGER) AS pos, token, weight FROM toks
