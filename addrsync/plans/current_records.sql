-- Rows flagged active in every entity table.
SELECT DISTINCT * FROM (
  SELECT 'addr_obj' AS "table", id, objectid, name AS name_or_number FROM addr_obj WHERE isactive
  UNION ALL SELECT 'houses', id, objectid, housenum FROM houses WHERE isactive
  UNION ALL SELECT 'apartments', id, objectid, number FROM apartments WHERE isactive
  UNION ALL SELECT kind, id, objectid, number FROM units WHERE isactive AND kind IN ('rooms', 'steads', 'carplaces')
)
