-- Schema from the newest local full release's root members and sample region 89.
WITH newest AS (SELECT max(version_id) AS v FROM releases WHERE full_file IS NOT NULL),
lines AS (
  SELECT DISTINCT version_id, archive, member, line_no, line FROM archive_lines
  WHERE archive = 'full' AND version_id = (SELECT v FROM newest) AND suffix(member, '.XML') AND strpos(member, 'NORMATIVE_DOCS') = 0 AND strpos(member, 'MUN_HIERARCHY') = 0
    AND strpos(member, 'CHANGE_HISTORY') = 0
    AND (NOT regexp_matches(member, '^[0-9]+/') OR CAST(regexp_extract(member, '^([0-9]+)/', 1) AS INTEGER) = 89)
),
names AS (
  SELECT lower(regexp_extract(member, 'AS_(.+?)_[0-9]', 1)) AS tbl, regexp_matches(member, '^[0-9]+/') AS regional,
    unnest(regexp_extract_all(line, '([A-Za-z_][A-Za-z0-9_.:-]*)="[^"]*"', 1)) AS attr
  FROM lines WHERE NOT starts_with(ltrim(replace(line, chr(65279), '')), '<?') AND NOT starts_with(ltrim(line), '</')
),
per AS (SELECT tbl, attr, bool_or(regional) AS regional FROM names GROUP BY tbl, attr),
cols AS (
  SELECT tbl, CASE WHEN lower(attr) = 'desc' THEN 'description' ELSE lower(attr) END AS col,
    CAST(row_number() OVER (PARTITION BY tbl ORDER BY attr) AS INTEGER) AS ordinal
  FROM per
)
SELECT tbl AS "table", col AS "column", ordinal,
  CASE WHEN strpos(col, 'date') > 0 THEN 'date'
       WHEN strpos(col, 'guid') > 0 OR strpos(col, 'adrobjectid') > 0 THEN 'string'
       WHEN starts_with(col, 'isa') THEN 'boolean'
       WHEN strpos(col, 'name') > 0 THEN 'string'
       WHEN strpos(col, 'id') > 0 OR strpos(col, 'level') > 0 OR strpos(col, 'type') > 0 THEN 'bigint'
       ELSE 'string' END AS type
FROM cols
UNION ALL
SELECT tbl, 'region', CAST(count(*) + 1 AS INTEGER), 'int' FROM per GROUP BY tbl HAVING bool_or(regional)
