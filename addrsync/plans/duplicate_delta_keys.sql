-- Keys listed more than once within one delta member.
WITH lines AS (
  SELECT DISTINCT version_id, archive, member, line_no, line FROM archive_lines WHERE archive = 'delta' AND suffix(member, '.XML') AND strpos(member, 'NORMATIVE_DOCS') = 0 AND strpos(member, 'MUN_HIERARCHY') = 0
    AND strpos(member, 'CHANGE_HISTORY') = 0
),
recs AS (
  SELECT version_id, member, lower(regexp_extract(member, 'AS_(.+?)_[0-9]', 1)) AS tbl,
    CASE WHEN regexp_matches(member, '^[0-9]+/') THEN CAST(regexp_extract(member, '^([0-9]+)/', 1) AS INTEGER) ELSE 0 END AS region,
    list_sort(regexp_extract_all(line, '[A-Za-z_][A-Za-z0-9_.:-]*="[^"]*"')) AS entries,
    line
  FROM lines WHERE NOT starts_with(ltrim(replace(line, chr(65279), '')), '<?') AND NOT starts_with(ltrim(line), '</')
),
keyed AS (
  SELECT version_id, member, tbl, region, entries,
    TRY_CAST(CASE WHEN tbl = 'reestr_objects' THEN regexp_extract(line, '(^|\s)OBJECTID="([^"]*)"', 2)
                  ELSE regexp_extract(line, '(^|\s)ID="([^"]*)"', 2) END AS BIGINT) AS key_value,
    CASE WHEN tbl = 'reestr_objects' THEN regexp_matches(line, '(^|\s)OBJECTID="') ELSE regexp_matches(line, '(^|\s)ID="') END AS has_key
  FROM recs
  WHERE tbl IN ('reestr_objects', 'adm_hierarchy', 'addr_obj', 'houses', 'apartments', 'rooms', 'steads', 'carplaces', 'houses_params')
    AND len(entries) > 0
)
SELECT version_id, member, tbl AS "table", region, key_value, count(*) AS n, count(DISTINCT entries) = 1 AS identical
FROM keyed WHERE has_key AND key_value IS NOT NULL
GROUP BY version_id, member, tbl, region, key_value HAVING count(*) > 1
