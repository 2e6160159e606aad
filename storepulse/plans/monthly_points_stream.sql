-- Final result of the streamed manager points: points, snapshots and stores per manager
-- and calendar month.
WITH owned AS (
    SELECT s.snapshot_id, s.store_id, s.collected_at, s.goal_met, m.manager_id, m.manager_name,
           strftime(timezone('UTC', s.collected_at), '%Y-%m') AS month
    FROM snapshots s
    JOIN stores st ON st.store_id = s.store_id AND st.active
    JOIN managers m ON m.manager_id = st.manager_id AND m.active
),
points AS (
    SELECT manager_id, month,
           count(*) FILTER (WHERE goal_met)::BIGINT AS points,
           count(*)::BIGINT AS snapshots,
           count(DISTINCT store_id)::BIGINT AS stores
    FROM owned GROUP BY manager_id, month
)
SELECT manager_id, month, points, snapshots, stores
FROM points
