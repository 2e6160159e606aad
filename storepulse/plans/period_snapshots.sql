-- Snapshots of the newest stored business period.
SELECT snapshot_id, store_id, period_end
FROM snapshots
WHERE period_start = (SELECT max(period_start) FROM snapshots)
