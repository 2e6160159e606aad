-- The goal flag each resolved capture freezes into its snapshot, after backfilling totals.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH names AS (SELECT store_name, min(store_id) AS store_id FROM stores GROUP BY store_name)
    SELECT c.store_name, c.collected_at, st.store_id,
           NOT (coalesce(st.sales_goal > 0 AND CASE WHEN sales = 0 THEN coalesce(list_sum(list_transform(sales_channels, lambda e: e.sales)), 0) ELSE sales END < st.sales_goal, false)
                OR coalesce(st.revenue_goal > 0 AND CASE WHEN revenue = 0 THEN coalesce(list_sum(list_transform(sales_channels, lambda e: e.revenue)), 0) ELSE revenue END::DECIMAL(12,2) < st.revenue_goal, false)) AS goal_met
    FROM captures c
    JOIN names n ON n.store_name = c.store_name
    JOIN stores st ON st.store_id = n.store_id
    WHERE (error IS NULL OR error = '')
)
