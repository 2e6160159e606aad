-- Points and snapshots per manager and month for the six months up to 2027-01-04 00:00 UTC.
WITH owned AS (
    SELECT s.snapshot_id, s.store_id, s.collected_at, s.goal_met, m.manager_id, m.manager_name,
           strftime(timezone('UTC', s.collected_at), '%Y-%m') AS month
    FROM snapshots s
    JOIN stores st ON st.store_id = s.store_id AND st.active
    JOIN managers m ON m.manager_id = st.manager_id AND m.active
)
SELECT manager_id, manager_name, month,
       count(*) FILTER (WHERE goal_met)::BIGINT AS points, count(*)::BIGINT AS snapshots
FROM owned
WHERE collected_at BETWEEN TIMESTAMPTZ '2027-01-04 00:00:00+00' - INTERVAL 6 MONTH
                       AND TIMESTAMPTZ '2027-01-04 00:00:00+00'
GROUP BY manager_id, manager_name, month
