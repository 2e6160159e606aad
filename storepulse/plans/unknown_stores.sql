-- Good captures whose store name matches no registered store exactly.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_name, collected_at
    FROM captures c
    WHERE (error IS NULL OR error = '') AND NOT EXISTS (SELECT 1 FROM stores st WHERE st.store_name = c.store_name)
)
