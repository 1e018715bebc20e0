-- Sync state after registering region 93 with no watermark.
SELECT region, version_sync FROM sync_state
UNION ALL SELECT 93, NULL WHERE NOT EXISTS (SELECT 1 FROM sync_state WHERE region = 93)
