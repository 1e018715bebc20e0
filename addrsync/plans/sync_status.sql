-- Watermarks beside the newest local full release and the newest known release.
SELECT region, version_sync,
  (SELECT max(version_id) FROM releases WHERE full_file IS NOT NULL) AS latest_full,
  (SELECT max(version_id) FROM releases) AS latest_version
FROM sync_state
