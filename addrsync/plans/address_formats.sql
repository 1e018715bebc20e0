-- Addresses in the nine formats; format 9 is the object's own label.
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
tw AS (
  SELECT dict, id, level, shortname, name,
    CASE WHEN shortname IS NULL THEN NULL
         WHEN strpos(shortname, '-') > 0 OR strpos(shortname, '.') > 0
           OR strpos(shortname, 'парк') > 0 OR strpos(shortname, 'край') > 0 THEN lower(shortname)
         ELSE lower(shortname || '.') END AS short_word,
    lower(name) AS full_word
  FROM (SELECT DISTINCT * FROM object_types)
),
ptype AS (
  SELECT level, shortname, short_word, full_word FROM tw WHERE dict = 'addr_obj_types'
  QUALIFY row_number() OVER (PARTITION BY level, shortname ORDER BY id DESC) = 1
),
htype AS (
  SELECT id, short_word, full_word, name FROM tw WHERE dict = 'house_types'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
atype AS (
  SELECT id, short_word, full_word FROM tw WHERE dict = 'apartment_types'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
rtype AS (
  SELECT id, short_word, full_word FROM tw WHERE dict = 'room_types'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
a_row AS (
  SELECT * FROM addr_obj WHERE isactive
  QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, name DESC NULLS LAST, typename DESC NULLS LAST) = 1
),
h_row AS (
  SELECT * FROM houses WHERE isactive
  QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, housenum DESC NULLS LAST, housetype DESC NULLS LAST,
    addnum1 DESC NULLS LAST, addtype1 DESC NULLS LAST, addnum2 DESC NULLS LAST, addtype2 DESC NULLS LAST) = 1
),
ap_row AS (
  SELECT * FROM apartments WHERE isactive
  QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, number DESC NULLS LAST, aparttype DESC NULLS LAST) = 1
),
rm_row AS (
  SELECT * FROM units WHERE isactive AND kind = 'rooms'
  QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, number DESC NULLS LAST, roomtype DESC NULLS LAST) = 1
),
num_row AS (
  SELECT * FROM units WHERE isactive AND kind IN ('steads', 'carplaces')
  QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY id DESC, number DESC NULLS LAST) = 1
),
objs AS (SELECT objectid, levelid FROM valid),
place_lab AS (
  SELECT o.objectid,
    nullif(CASE WHEN o.levelid <= 3 THEN concat_ws(' ', a.name, p.short_word) ELSE concat_ws(' ', p.short_word, a.name) END, '') AS lt,
    nullif(CASE WHEN o.levelid <= 3 THEN concat_ws(' ', a.name, p.full_word) ELSE concat_ws(' ', p.full_word, a.name) END, '') AS lf,
    nullif(concat_ws(' ', a.name), '') AS ln
  FROM objs o LEFT JOIN a_row a ON a.objectid = o.objectid
  LEFT JOIN ptype p ON p.level = o.levelid AND p.shortname = a.typename
  WHERE o.levelid BETWEEN 1 AND 8
),
house_lab AS (
  SELECT o.objectid,
    nullif(concat_ws(' ', t1.short_word, h.housenum, t2.short_word, h.addnum1, t3.short_word, h.addnum2), '') AS lt,
    nullif(concat_ws(' ', t1.full_word, h.housenum, t2.full_word, h.addnum1, t3.full_word, h.addnum2), '') AS lf,
    nullif(concat_ws(' ', h.housenum, h.addnum1, h.addnum2), '') AS ln
  FROM objs o LEFT JOIN h_row h ON h.objectid = o.objectid
  LEFT JOIN htype t1 ON t1.id = h.housetype LEFT JOIN htype t2 ON t2.id = h.addtype1 LEFT JOIN htype t3 ON t3.id = h.addtype2
  WHERE o.levelid = 10
),
unit_lab AS (
  SELECT o.objectid, nullif(concat_ws(' ', t.short_word, x.number), '') AS lt,
    nullif(concat_ws(' ', t.full_word, x.number), '') AS lf, nullif(concat_ws(' ', x.number), '') AS ln
  FROM objs o LEFT JOIN ap_row x ON x.objectid = o.objectid LEFT JOIN atype t ON t.id = x.aparttype
  WHERE o.levelid = 11
  UNION ALL
  SELECT o.objectid, nullif(concat_ws(' ', t.short_word, x.number), ''),
    nullif(concat_ws(' ', t.full_word, x.number), ''), nullif(concat_ws(' ', x.number), '')
  FROM objs o LEFT JOIN rm_row x ON x.objectid = o.objectid LEFT JOIN rtype t ON t.id = x.roomtype
  WHERE o.levelid = 12
),
other_lab AS (
  SELECT o.objectid, nullif(n.number, '') AS lt, nullif(n.number, '') AS lf, nullif(n.number, '') AS ln
  FROM objs o LEFT JOIN num_row n ON n.objectid = o.objectid WHERE o.levelid IN (9, 17)
  UNION ALL
  SELECT o.objectid, x, x, x FROM (
    SELECT objectid, 'unknown levelid: ' || CAST(levelid AS VARCHAR) || ' for objectid: ' || CAST(objectid AS VARCHAR) AS x
    FROM objs WHERE levelid NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 17)
  ) o
),
labs AS (
  SELECT * FROM place_lab UNION ALL SELECT * FROM house_lab UNION ALL SELECT * FROM unit_lab UNION ALL SELECT * FROM other_lab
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
),
fmts(fmt, lo, hi, extra) AS (VALUES (1, 1, 17, 0), (2, 4, 12, 17), (3, 7, 12, 17), (4, 1, 6, 0), (5, 1, 3, 0), (6, 4, 6, 0), (7, 7, 8, 0), (8, 9, 12, 17)),
per AS (
  SELECT c.objectid, f.fmt, string_agg(l.lt, ', ' ORDER BY c.depth DESC) AS address
  FROM chain c JOIN labs l ON l.objectid = c.node CROSS JOIN fmts f
  WHERE l.lt IS NOT NULL AND l.lt <> ''
    AND ((c.levelid BETWEEN f.lo AND f.hi) OR c.levelid = f.extra OR c.levelid NOT IN (1,2,3,4,5,6,7,8,9,10,11,12,17)
         OR (f.fmt = 1))
  GROUP BY c.objectid, f.fmt
)
SELECT objectid, CAST(fmt AS INTEGER) AS fmt, address FROM per WHERE address IS NOT NULL AND address <> ''
UNION ALL
SELECT o.objectid, 9, l.lt FROM objs o JOIN labs l ON l.objectid = o.objectid WHERE l.lt IS NOT NULL AND l.lt <> ''
