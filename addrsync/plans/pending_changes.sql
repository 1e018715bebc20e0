-- Per stale region: the full snapshot if never loaded, then deltas up to the first missing one.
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
newest AS (SELECT max(version_id) AS v FROM manifest),
full_base AS (SELECT max(version_id) AS v FROM manifest WHERE full_file IS NOT NULL),
stale AS (
  SELECT region, version_sync IS NULL AS needs_full, coalesce(version_sync, (SELECT v FROM full_base)) AS base
  FROM sync_state WHERE version_sync IS NULL OR version_sync < (SELECT v FROM newest)
),
gap AS (
  SELECT s.region, min(m.version_id) AS first_gap FROM stale s JOIN manifest m ON m.version_id > s.base AND m.delta_file IS NULL
  GROUP BY s.region
),
rows_ AS (
  SELECT region, base AS version_id, 'full' AS archive, 0 AS o FROM stale WHERE needs_full AND base IS NOT NULL
  UNION ALL
  SELECT s.region, m.version_id, 'delta', 1 FROM stale s JOIN manifest m ON m.version_id > s.base AND m.delta_file IS NOT NULL
  LEFT JOIN gap g ON g.region = s.region WHERE g.first_gap IS NULL OR m.version_id < g.first_gap
)
SELECT region, version_id, archive, CAST(row_number() OVER (PARTITION BY region ORDER BY o, version_id) AS INTEGER) AS seq FROM rows_
