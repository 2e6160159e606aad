-- The 2027-01 leaderboard: scored managers by points, then idle ones, numbered without ties.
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
),
owners AS (
    SELECT m.manager_id, m.manager_name, count(*)::BIGINT AS active_stores
    FROM managers m JOIN stores st ON st.manager_id = m.manager_id AND st.active
    WHERE m.active
    GROUP BY m.manager_id, m.manager_name
),
board AS (
    SELECT o.manager_id, o.manager_name, o.active_stores,
           p.manager_id IS NULL AS idle,
           coalesce(p.points, 0)::BIGINT AS points, coalesce(p.stores, 0)::BIGINT AS stores_collected,
           coalesce(p.snapshots, 0)::BIGINT AS snapshots,
           CASE WHEN p.manager_id IS NULL THEN 0.0
                ELSE round(p.points::DECIMAL(38,10) / p.snapshots * 100, 1)::DOUBLE END AS hit_rate
    FROM owners o LEFT JOIN points p ON p.manager_id = o.manager_id AND p.month = '2027-01'
)
SELECT (row_number() OVER (ORDER BY idle, CASE WHEN idle THEN 0 ELSE points END DESC,
                                      manager_name, manager_id))::INTEGER AS position,
       manager_id, manager_name, points, active_stores, stores_collected, snapshots, hit_rate,
       '2027-01' AS month
FROM board
