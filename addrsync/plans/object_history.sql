-- Every version of the catalog's place objects.
SELECT DISTINCT id, objectid, name, typename, level, previd, nextid, startdate, enddate, isactual, isactive
FROM addr_obj WHERE objectid IN (SELECT objectid FROM seed_catalog)
