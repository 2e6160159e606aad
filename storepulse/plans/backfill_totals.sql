-- Capture totals where a zero sales or revenue total is replaced by its sales channels' sum.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_name, collected_at, contacts, CASE WHEN sales = 0 THEN coalesce(list_sum(list_transform(sales_channels, lambda e: e.sales)), 0) ELSE sales END AS sales, CASE WHEN revenue = 0 THEN coalesce(list_sum(list_transform(sales_channels, lambda e: e.revenue)), 0) ELSE revenue END::DECIMAL(12,2) AS revenue
    FROM captures
)
