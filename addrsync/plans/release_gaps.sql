-- Releases without a delta file and how many synced regions they hold back.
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
)
SELECT m.version_id, count(*) AS regions_waiting
FROM manifest m JOIN sync_state s ON s.version_sync IS NOT NULL AND s.version_sync < m.version_id
WHERE m.delta_file IS NULL GROUP BY m.version_id
