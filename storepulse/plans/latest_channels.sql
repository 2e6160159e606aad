-- Raw channel rows of each active store's newest snapshot, NULL sales and revenue as 0.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY collected_at DESC, snapshot_id DESC) AS rn
        FROM snapshots
        WHERE collected_at <= TIMESTAMPTZ '2027-01-04 00:00:00+00'
    ) WHERE rn = 1
)
SELECT l.store_id, c.snapshot_id, c.channel, c.contacts,
       coalesce(c.sales, 0) AS sales, coalesce(c.revenue, 0)::DECIMAL(12,2) AS revenue
FROM latest l
JOIN stores st ON st.store_id = l.store_id AND st.active
JOIN snapshot_channels c ON c.snapshot_id = l.snapshot_id
