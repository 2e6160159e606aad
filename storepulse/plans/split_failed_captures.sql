-- Every capture row with its failed flag (error neither NULL nor empty) and its error text.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_name, collected_at,
           (error IS NOT NULL AND error <> '') AS failed,
           CASE WHEN error IS NOT NULL AND error <> '' THEN error END AS error
    FROM captures
)
