-- Snapshots collected in the reporting month, 2027-01 (UTC).
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT snapshot_id, store_id, collected_at
    FROM snapshots
    WHERE collected_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' AND collected_at < TIMESTAMPTZ '2027-02-01 00:00:00+00'
)
