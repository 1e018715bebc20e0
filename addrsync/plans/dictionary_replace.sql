-- Dictionaries after region 0's pending delta releases: a shipped dictionary replaces the old one whole.
WITH
fetches AS (SELECT fetched_at, max(version_id) AS top FROM releases GROUP BY fetched_at),
known AS (
  SELECT f.fetched_at, coalesce((SELECT max(g.top) FROM fetches g WHERE g.fetched_at < f.fetched_at), 0) AS known_max FROM fetches f
),
appended AS (
  SELECT r.* FROM releases r JOIN known k ON k.fetched_at = r.fetched_at WHERE r.version_id > k.known_max
),
first_fetch AS (
  SELECT version_id, export_date, delta_url, full_url, fetched_at FROM appended
  QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY fetched_at, export_date, delta_url, full_url) = 1
),
files AS (
  SELECT version_id, delta_file, full_file FROM releases
  QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY fetched_at DESC, delta_file DESC NULLS LAST, full_file DESC NULLS LAST) = 1
),
manifest AS (
  SELECT f.version_id, strptime(f.export_date, '%Y.%m.%d')::DATE AS export_date, f.delta_url, f.full_url,
    f.fetched_at AS first_fetched_at, x.delta_file, x.full_file
  FROM first_fetch f JOIN files x ON x.version_id = f.version_id
),
base0 AS (SELECT version_sync AS base FROM sync_state WHERE region = 0 AND version_sync IS NOT NULL
          AND version_sync < (SELECT max(version_id) FROM manifest)),
gap AS (SELECT min(m.version_id) AS first_gap FROM manifest m WHERE m.version_id > (SELECT base FROM base0) AND m.delta_file IS NULL),
plan AS (
  SELECT m.version_id FROM manifest m
  WHERE m.version_id > (SELECT base FROM base0) AND m.delta_file IS NOT NULL
    AND ((SELECT first_gap FROM gap) IS NULL OR m.version_id < (SELECT first_gap FROM gap))
),
members AS (
  SELECT DISTINCT version_id, member, lower(regexp_extract(member, 'AS_(.+?)_[0-9]', 1)) AS dict FROM archive_lines
  WHERE archive = 'delta' AND NOT regexp_matches(member, '^[0-9]+/') AND suffix(member, '.XML') AND strpos(member, 'NORMATIVE_DOCS') = 0 AND strpos(member, 'MUN_HIERARCHY') = 0
    AND strpos(member, 'CHANGE_HISTORY') = 0
    AND version_id IN (SELECT version_id FROM plan)
),
shipped AS (
  SELECT * FROM members WHERE dict IN ('addr_obj_types', 'house_types', 'apartment_types', 'room_types')
  QUALIFY version_id = max(version_id) OVER (PARTITION BY dict)
),
lines AS (
  SELECT DISTINCT l.version_id, l.member, l.line_no, l.line, s.dict FROM archive_lines l
  JOIN shipped s ON s.version_id = l.version_id AND s.member = l.member WHERE l.archive = 'delta'
),
recs AS (
  SELECT dict,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)ID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS id,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)LEVEL="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)LEVEL="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS level,
    CASE WHEN regexp_matches(line, '(^|\s)SHORTNAME="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)SHORTNAME="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END AS shortname,
    CASE WHEN regexp_matches(line, '(^|\s)NAME="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)NAME="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END AS name,
    CASE WHEN regexp_matches(line, '(^|\s)DESC="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)DESC="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END AS description,
    CASE lower(nullif(CASE WHEN regexp_matches(line, '(^|\s)ISACTIVE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ISACTIVE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '')) WHEN '1' THEN true WHEN 'true' THEN true WHEN '0' THEN false WHEN 'false' THEN false END AS isactive,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)STARTDATE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)STARTDATE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS DATE) AS startdate,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)ENDDATE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ENDDATE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS DATE) AS enddate,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)UPDATEDATE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)UPDATEDATE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS DATE) AS updatedate
  FROM lines WHERE NOT starts_with(ltrim(replace(line, chr(65279), '')), '<?') AND NOT starts_with(ltrim(line), '</') AND regexp_matches(line, '[A-Za-z_][A-Za-z0-9_.:-]*="')
)
SELECT dict, id, CASE WHEN dict = 'addr_obj_types' THEN level END AS level, shortname, name, description, isactive, startdate, enddate, updatedate
FROM recs
UNION ALL
SELECT dict, id, level, shortname, name, description, isactive, startdate, enddate, updatedate FROM object_types
WHERE dict NOT IN (SELECT dict FROM shipped)
