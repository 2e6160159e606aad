-- Snapshots the lowest-id admin sees when asking for all managers: a non-admin viewer would
-- see only their own stores' snapshots, an admin all of them or one manager's.
WITH viewer AS (
    SELECT manager_id, is_admin FROM managers WHERE is_admin ORDER BY manager_id LIMIT 1
)
SELECT s.snapshot_id, s.store_id
FROM snapshots s
LEFT JOIN stores st ON st.store_id = s.store_id, viewer v
WHERE v.is_admin OR st.manager_id = v.manager_id
