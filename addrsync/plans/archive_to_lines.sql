-- Every XML member's lines with region and table, no skip list.
SELECT DISTINCT
  CASE WHEN regexp_matches(member, '^[0-9]+/') THEN CAST(regexp_extract(member, '^([0-9]+)/', 1) AS INTEGER) ELSE 0 END AS region,
  lower(regexp_extract(member, 'AS_(.+?)_[0-9]', 1)) AS "table", version_id, archive, member, line_no, line
FROM archive_lines WHERE suffix(member, '.XML')
