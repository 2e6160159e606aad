-- Each resolved capture with the five metrics of the store's newest earlier row, stored or landed.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH names AS (SELECT store_name, min(store_id) AS store_id FROM stores GROUP BY store_name),
    batch AS (
        SELECT DISTINCT n.store_id, c.collected_at,
               coalesce(c.google_contacts, 0) AS g, coalesce(c.meta_contacts, 0) AS m,
               coalesce(c.group_contacts, 0) AS p, coalesce(c.sales, 0) AS s,
               coalesce(c.revenue, 0)::DECIMAL(12,2) AS r
        FROM captures c JOIN names n ON n.store_name = c.store_name
        WHERE (error IS NULL OR error = '')
    ),
    pool AS (
        SELECT store_id, collected_at, snapshot_id, coalesce(google_contacts, 0) AS g,
               coalesce(meta_contacts, 0) AS m, coalesce(group_contacts, 0) AS p,
               coalesce(sales, 0) AS s, coalesce(revenue, 0) AS r
        FROM snapshots
        UNION ALL
        SELECT store_id, collected_at, NULL, g, m, p, s, r FROM batch
    ),
    keys AS (SELECT DISTINCT store_id, collected_at FROM batch)
    SELECT k.store_id, k.collected_at, prev.store_id IS NOT NULL AS has_previous,
           coalesce(prev.g, 0)::BIGINT AS prev_google, coalesce(prev.m, 0)::BIGINT AS prev_meta,
           coalesce(prev.p, 0)::BIGINT AS prev_group, coalesce(prev.s, 0)::BIGINT AS prev_sales,
           coalesce(prev.r, 0)::DECIMAL(12,2) AS prev_revenue
    FROM keys k
    LEFT JOIN LATERAL (
        SELECT * FROM pool
        WHERE pool.store_id = k.store_id AND pool.collected_at < k.collected_at
        ORDER BY pool.collected_at DESC, pool.snapshot_id DESC NULLS FIRST
        LIMIT 1
    ) prev ON true
)
