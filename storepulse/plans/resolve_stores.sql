-- Good captures with the id and current goals of the store they name (lowest id on a shared name).
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH names AS (SELECT store_name, min(store_id) AS store_id FROM stores GROUP BY store_name)
    SELECT c.store_name, c.collected_at, st.store_id, st.sales_goal, st.revenue_goal
    FROM captures c
    JOIN names n ON n.store_name = c.store_name
    JOIN stores st ON st.store_id = n.store_id
    WHERE (error IS NULL OR error = '')
)
