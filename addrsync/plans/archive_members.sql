-- Kept archive members with region and table parsed from their names.
SELECT DISTINCT version_id, archive, member,
  CASE WHEN regexp_matches(member, '^[0-9]+/') THEN CAST(regexp_extract(member, '^([0-9]+)/', 1) AS INTEGER) ELSE 0 END AS region,
  lower(regexp_extract(member, 'AS_(.+?)_[0-9]', 1)) AS "table"
FROM archive_lines
WHERE suffix(member, '.XML') AND strpos(member, 'NORMATIVE_DOCS') = 0 AND strpos(member, 'MUN_HIERARCHY') = 0
  AND strpos(member, 'CHANGE_HISTORY') = 0
