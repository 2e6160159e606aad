-- Raw channel rows of every snapshot (all periods), NULL sales and revenue as 0.
SELECT s.period_start, st.store_name, c.snapshot_id, c.channel, c.contacts,
       coalesce(c.sales, 0) AS sales, coalesce(c.revenue, 0)::DECIMAL(12,2) AS revenue
FROM snapshot_channels c
JOIN snapshots s ON s.snapshot_id = c.snapshot_id
LEFT JOIN stores st ON st.store_id = s.store_id
ORDER BY st.store_name, c.contacts DESC, c.channel, c.snapshot_id
