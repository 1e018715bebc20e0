-- Path test for stand-in pairs taken from every edge: true when the id is a non-final path component.
WITH pairs AS (
  SELECT objectid, parentobjid AS ancestor_id FROM adm_hierarchy
  UNION SELECT parentobjid, objectid FROM adm_hierarchy
  UNION SELECT objectid, objectid FROM adm_hierarchy
),
comps AS (
  SELECT DISTINCT objectid, c.comp FROM (
    SELECT objectid, string_split(path, '.') AS parts FROM adm_hierarchy WHERE path IS NOT NULL
  ) x, LATERAL (SELECT unnest(x.parts[1:len(x.parts) - 1]) AS comp) c
)
SELECT p.objectid, p.ancestor_id,
  EXISTS (SELECT 1 FROM comps c WHERE c.objectid = p.objectid AND c.comp = CAST(p.ancestor_id AS VARCHAR)) AS is_ancestor
FROM pairs p
