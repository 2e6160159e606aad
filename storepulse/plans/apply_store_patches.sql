-- The store dimension after applying the ordered partial updates: per store and field the
-- last non-NULL patched value (an empty secret is ignored); patches of unknown ids do nothing.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM (
    WITH latest AS (
        SELECT store_id,
               arg_max(store_name, seq) FILTER (WHERE store_name IS NOT NULL) AS store_name,
               arg_max(base_url, seq) FILTER (WHERE base_url IS NOT NULL) AS base_url,
               arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS email,
               arg_max(secret, seq) FILTER (WHERE secret IS NOT NULL AND secret <> '') AS secret,
               arg_max(manager_id, seq) FILTER (WHERE manager_id IS NOT NULL) AS manager_id,
               arg_max(active, seq) FILTER (WHERE active IS NOT NULL) AS active,
               arg_max(sales_goal, seq) FILTER (WHERE sales_goal IS NOT NULL) AS sales_goal,
               arg_max(revenue_goal, seq) FILTER (WHERE revenue_goal IS NOT NULL) AS revenue_goal
        FROM store_patches
        GROUP BY store_id
    )
    SELECT s.store_id, coalesce(p.store_name, s.store_name) AS store_name, coalesce(p.base_url, s.base_url) AS base_url, coalesce(p.email, s.email) AS email, coalesce(p.secret, s.secret) AS secret, coalesce(p.manager_id, s.manager_id) AS manager_id, coalesce(p.active, s.active) AS active, s.created_at, coalesce(p.sales_goal, s.sales_goal) AS sales_goal, coalesce(p.revenue_goal, s.revenue_goal) AS revenue_goal
    FROM stores s LEFT JOIN latest p ON p.store_id = s.store_id
)
