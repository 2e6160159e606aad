-- Channel rows joined to their snapshots, with the defaults later schema versions give older rows.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT s.snapshot_id, s.store_id, s.collected_at, coalesce(s.group_contacts, 0) AS group_contacts,
           coalesce(s.goal_met, false) AS goal_met, c.channel, c.contacts,
           coalesce(c.sales, 0) AS sales, coalesce(c.revenue, 0)::DECIMAL(12,2) AS revenue
    FROM snapshot_channels c JOIN snapshots s ON s.snapshot_id = c.snapshot_id
)
