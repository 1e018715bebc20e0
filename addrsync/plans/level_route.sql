-- Entity table of every registry object's level.
SELECT objectid, levelid, CASE WHEN levelid BETWEEN 1 AND 8 THEN 'addresses' WHEN levelid = 9 THEN 'steads'
  WHEN levelid = 10 THEN 'houses' WHEN levelid = 11 THEN 'apartments' WHEN levelid = 12 THEN 'rooms'
  WHEN levelid = 17 THEN 'carplaces' END AS object_table
FROM reestr_objects
