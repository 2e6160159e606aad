-- Every violation of the stored tables' declared constraints, one row each: repeated keys,
-- repeated manager emails, NULLs in required columns (after later-version defaults), texts over
-- their length limit, negative counts or money, and foreign keys naming no parent row.
SELECT 'managers' AS table_name, 'primary_key' AS rule, 'manager_id' AS column_name, manager_id::VARCHAR AS row_key FROM managers GROUP BY manager_id HAVING count(*) > 1
UNION ALL
SELECT 'stores' AS table_name, 'primary_key' AS rule, 'store_id' AS column_name, store_id::VARCHAR AS row_key FROM stores GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'snapshots' AS table_name, 'primary_key' AS rule, 'snapshot_id' AS column_name, snapshot_id::VARCHAR AS row_key FROM snapshots GROUP BY snapshot_id HAVING count(*) > 1
UNION ALL
SELECT 'snapshot_channels' AS table_name, 'primary_key' AS rule, 'snapshot_id,channel' AS column_name, coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') AS row_key FROM snapshot_channels GROUP BY snapshot_id, channel HAVING count(*) > 1
UNION ALL
SELECT 'managers', 'unique', 'email', email FROM managers GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'managers', 'not_null', 'manager_id', manager_id::VARCHAR FROM managers WHERE manager_id IS NULL
UNION ALL
SELECT 'managers', 'not_null', 'manager_name', manager_id::VARCHAR FROM managers WHERE manager_name IS NULL
UNION ALL
SELECT 'managers', 'not_null', 'email', manager_id::VARCHAR FROM managers WHERE email IS NULL
UNION ALL
SELECT 'managers', 'not_null', 'is_admin', manager_id::VARCHAR FROM managers WHERE coalesce(is_admin, false) IS NULL
UNION ALL
SELECT 'stores', 'not_null', 'store_id', store_id::VARCHAR FROM stores WHERE store_id IS NULL
UNION ALL
SELECT 'stores', 'not_null', 'store_name', store_id::VARCHAR FROM stores WHERE store_name IS NULL
UNION ALL
SELECT 'stores', 'not_null', 'base_url', store_id::VARCHAR FROM stores WHERE base_url IS NULL
UNION ALL
SELECT 'stores', 'not_null', 'email', store_id::VARCHAR FROM stores WHERE email IS NULL
UNION ALL
SELECT 'snapshots', 'not_null', 'snapshot_id', snapshot_id::VARCHAR FROM snapshots WHERE snapshot_id IS NULL
UNION ALL
SELECT 'snapshots', 'not_null', 'store_id', snapshot_id::VARCHAR FROM snapshots WHERE store_id IS NULL
UNION ALL
SELECT 'snapshots', 'not_null', 'period_start', snapshot_id::VARCHAR FROM snapshots WHERE period_start IS NULL
UNION ALL
SELECT 'snapshots', 'not_null', 'period_end', snapshot_id::VARCHAR FROM snapshots WHERE period_end IS NULL
UNION ALL
SELECT 'snapshots', 'not_null', 'goal_met', snapshot_id::VARCHAR FROM snapshots WHERE coalesce(goal_met, false) IS NULL
UNION ALL
SELECT 'snapshot_channels', 'not_null', 'snapshot_id', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE snapshot_id IS NULL
UNION ALL
SELECT 'snapshot_channels', 'not_null', 'channel', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE channel IS NULL
UNION ALL
SELECT 'snapshot_channels', 'not_null', 'sales', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE coalesce(sales, 0) IS NULL
UNION ALL
SELECT 'snapshot_channels', 'not_null', 'revenue', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE coalesce(revenue, 0) IS NULL
UNION ALL
SELECT 'managers', 'length', 'manager_name', manager_id::VARCHAR FROM managers WHERE length(manager_name) > 120
UNION ALL
SELECT 'managers', 'length', 'email', manager_id::VARCHAR FROM managers WHERE length(email) > 120
UNION ALL
SELECT 'stores', 'length', 'store_name', store_id::VARCHAR FROM stores WHERE length(store_name) > 120
UNION ALL
SELECT 'stores', 'length', 'email', store_id::VARCHAR FROM stores WHERE length(email) > 120
UNION ALL
SELECT 'stores', 'length', 'base_url', store_id::VARCHAR FROM stores WHERE length(base_url) > 255
UNION ALL
SELECT 'snapshot_channels', 'length', 'channel', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE length(channel) > 80
UNION ALL
SELECT 'stores', 'non_negative', 'sales_goal', store_id::VARCHAR FROM stores WHERE sales_goal < 0
UNION ALL
SELECT 'stores', 'non_negative', 'revenue_goal', store_id::VARCHAR FROM stores WHERE revenue_goal < 0
UNION ALL
SELECT 'snapshots', 'non_negative', 'google_contacts', snapshot_id::VARCHAR FROM snapshots WHERE google_contacts < 0
UNION ALL
SELECT 'snapshots', 'non_negative', 'meta_contacts', snapshot_id::VARCHAR FROM snapshots WHERE meta_contacts < 0
UNION ALL
SELECT 'snapshots', 'non_negative', 'group_contacts', snapshot_id::VARCHAR FROM snapshots WHERE coalesce(group_contacts, 0) < 0
UNION ALL
SELECT 'snapshots', 'non_negative', 'contacts', snapshot_id::VARCHAR FROM snapshots WHERE contacts < 0
UNION ALL
SELECT 'snapshots', 'non_negative', 'sales', snapshot_id::VARCHAR FROM snapshots WHERE sales < 0
UNION ALL
SELECT 'snapshots', 'non_negative', 'revenue', snapshot_id::VARCHAR FROM snapshots WHERE revenue < 0
UNION ALL
SELECT 'snapshot_channels', 'non_negative', 'contacts', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE contacts < 0
UNION ALL
SELECT 'snapshot_channels', 'non_negative', 'sales', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE coalesce(sales, 0) < 0
UNION ALL
SELECT 'snapshot_channels', 'non_negative', 'revenue', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels WHERE coalesce(revenue, 0) < 0
UNION ALL
SELECT 'stores', 'foreign_key', 'manager_id', store_id::VARCHAR FROM stores x WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM managers p WHERE p.manager_id = x.manager_id)
UNION ALL
SELECT 'snapshots', 'foreign_key', 'store_id', snapshot_id::VARCHAR FROM snapshots x WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores p WHERE p.store_id = x.store_id)
UNION ALL
SELECT 'snapshot_channels', 'foreign_key', 'snapshot_id', coalesce(snapshot_id::VARCHAR, '') || '|' || coalesce(channel::VARCHAR, '') FROM snapshot_channels x WHERE snapshot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshots p WHERE p.snapshot_id = x.snapshot_id)
