-- Active managers with their number of active stores, zero included.
SELECT m.manager_id, m.manager_name, m.email, m.is_admin,
       (SELECT count(*) FROM stores st WHERE st.manager_id = m.manager_id AND st.active)::BIGINT AS active_stores
FROM managers m
WHERE m.active
