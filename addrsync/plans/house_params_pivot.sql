-- Unexpired building parameters as columns; the highest id wins per type.
WITH live AS (SELECT DISTINCT * FROM houses_params WHERE enddate > DATE '2024-06-01' AND typeid IN (5, 6, 7, 8, 19)),
best AS (SELECT objectid, typeid, value FROM live QUALIFY row_number() OVER (PARTITION BY objectid, typeid ORDER BY id DESC, value DESC NULLS LAST) = 1)
SELECT objectid,
  max(value) FILTER (WHERE typeid = 5) AS postindex, max(value) FILTER (WHERE typeid = 6) AS okato,
  max(value) FILTER (WHERE typeid = 7) AS oktmo, max(value) FILTER (WHERE typeid = 8) AS cadastrnum,
  max(value) FILTER (WHERE typeid = 19) AS apartmentbuilding
FROM best GROUP BY objectid
