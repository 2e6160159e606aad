-- The newest stored snapshot of each store as of 2027-01-04 00:00 UTC
-- (greatest collected_at, ties broken by the greatest snapshot_id).
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_id, snapshot_id, collected_at, period_start, period_end, contacts, sales, revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY collected_at DESC, snapshot_id DESC) AS rn
        FROM snapshots
        WHERE collected_at <= TIMESTAMPTZ '2027-01-04 00:00:00+00'
    )
    WHERE rn = 1
)
