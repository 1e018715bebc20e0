-- House records of all kept members typed by column-name rules.
WITH
hlines AS (
  SELECT DISTINCT version_id, archive, member, line_no, line FROM archive_lines WHERE suffix(member, '.XML') AND strpos(member, 'NORMATIVE_DOCS') = 0 AND strpos(member, 'MUN_HIERARCHY') = 0
    AND strpos(member, 'CHANGE_HISTORY') = 0
    AND lower(regexp_extract(member, 'AS_(.+?)_[0-9]', 1)) = 'houses'
),
hrecs AS (
  SELECT version_id, archive,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)ID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS id,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)OBJECTID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)OBJECTID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS objectid,
    lower(CASE WHEN regexp_matches(line, '(^|\s)OBJECTGUID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)OBJECTGUID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END) AS objectguid,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)CHANGEID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)CHANGEID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS changeid,
    CASE WHEN regexp_matches(line, '(^|\s)HOUSENUM="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)HOUSENUM="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END AS housenum,
    CASE WHEN regexp_matches(line, '(^|\s)ADDNUM1="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ADDNUM1="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END AS addnum1,
    CASE WHEN regexp_matches(line, '(^|\s)ADDNUM2="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ADDNUM2="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END AS addnum2,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)HOUSETYPE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)HOUSETYPE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS housetype,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)ADDTYPE1="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ADDTYPE1="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS addtype1,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)ADDTYPE2="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ADDTYPE2="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS addtype2,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)OPERTYPEID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)OPERTYPEID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS opertypeid,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)PREVID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)PREVID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS previd,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)NEXTID="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)NEXTID="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS BIGINT) AS nextid,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)UPDATEDATE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)UPDATEDATE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS DATE) AS updatedate,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)STARTDATE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)STARTDATE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS DATE) AS startdate,
    CAST(nullif(CASE WHEN regexp_matches(line, '(^|\s)ENDDATE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ENDDATE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '') AS DATE) AS enddate,
    CASE lower(nullif(CASE WHEN regexp_matches(line, '(^|\s)ISACTUAL="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ISACTUAL="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '')) WHEN '1' THEN true WHEN 'true' THEN true WHEN '0' THEN false WHEN 'false' THEN false END AS isactual,
    CASE lower(nullif(CASE WHEN regexp_matches(line, '(^|\s)ISACTIVE="') THEN replace(replace(replace(replace(replace(regexp_extract(line, '(^|\s)ISACTIVE="([^"]*)"', 2), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&amp;', '&') END, '')) WHEN '1' THEN true WHEN 'true' THEN true WHEN '0' THEN false WHEN 'false' THEN false END AS isactive,
    CASE WHEN regexp_matches(member, '^[0-9]+/') THEN CAST(regexp_extract(member, '^([0-9]+)/', 1) AS INTEGER) ELSE 0 END AS region
  FROM hlines WHERE NOT starts_with(ltrim(replace(line, chr(65279), '')), '<?') AND NOT starts_with(ltrim(line), '</') AND regexp_matches(line, '[A-Za-z_][A-Za-z0-9_.:-]*="')
)
SELECT version_id, id, objectid, objectguid, changeid, housenum, addnum1, addnum2, housetype, addtype1, addtype2, opertypeid, previd, nextid, updatedate, startdate, enddate, isactual, isactive, region FROM hrecs
