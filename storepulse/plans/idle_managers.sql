-- Active managers who own an active store but have no snapshot in 2027-01.
WITH owned AS (
    SELECT s.snapshot_id, s.store_id, s.collected_at, s.goal_met, m.manager_id, m.manager_name,
           strftime(timezone('UTC', s.collected_at), '%Y-%m') AS month
    FROM snapshots s
    JOIN stores st ON st.store_id = s.store_id AND st.active
    JOIN managers m ON m.manager_id = st.manager_id AND m.active
),
owners AS (
    SELECT m.manager_id, m.manager_name, count(*)::BIGINT AS active_stores
    FROM managers m JOIN stores st ON st.manager_id = m.manager_id AND st.active
    WHERE m.active
    GROUP BY m.manager_id, m.manager_name
)
SELECT manager_id, manager_name, active_stores
FROM owners o
WHERE NOT EXISTS (SELECT 1 FROM owned w WHERE w.manager_id = o.manager_id AND w.month = '2027-01')
