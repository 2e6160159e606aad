-- Channel rows a snapshot stores, per valid capture: each contact entry with the sales of the
-- entry with the same key (trimmed, lower case), else of the first entry sharing a token of
-- 4+ characters, else 0; then every raw sales entry whose key no contact entry has.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH good AS (
        SELECT row_number() OVER () AS cid, store_name, collected_at, contact_channels, sales_channels
        FROM captures WHERE (error IS NULL OR error = '')
    ),
    sales_raw AS (
        SELECT cid, store_name, collected_at, e.label, e.sales, e.revenue, lower(regexp_replace(e.label, '^\s+|\s+$', '', 'g')) AS key
        FROM (SELECT cid, store_name, collected_at, unnest(sales_channels) AS e FROM good)
    ),
    sales_pos AS (
        SELECT cid, unnest(sales_channels) AS e, generate_subscripts(sales_channels, 1) AS i FROM good
    ),
    dedup AS (
        SELECT cid, lower(regexp_replace(e.label, '^\s+|\s+$', '', 'g')) AS key, min(i) AS first_i,
               arg_max(e.sales, i) AS sales, arg_max(e.revenue, i) AS revenue
        FROM sales_pos
        WHERE e.label IS NOT NULL
        GROUP BY cid, lower(regexp_replace(e.label, '^\s+|\s+$', '', 'g'))
    ),
    dedup_tokens AS (
        SELECT *, list_filter(regexp_split_to_array(key, '\s+'), lambda t: length(t) >= 4) AS tokens FROM dedup
    ),
    contact_pos AS (
        SELECT g.cid, g.store_name, g.collected_at, x.e.label AS label, x.e.contacts AS contacts, x.j,
               lower(regexp_replace(x.e.label, '^\s+|\s+$', '', 'g')) AS key
        FROM good g,
             LATERAL (SELECT unnest(g.contact_channels) AS e, generate_subscripts(g.contact_channels, 1) AS j) x
    ),
    matched AS (
        SELECT c.*,
               coalesce(
                   (SELECT d.first_i FROM dedup d WHERE d.cid = c.cid AND d.key = c.key),
                   (SELECT min(d.first_i) FROM dedup_tokens d
                    WHERE d.cid = c.cid AND len(list_filter(d.tokens, lambda t: contains(c.key, t))) > 0)
               ) AS hit
        FROM contact_pos c
    )
    SELECT m.store_name, m.collected_at, m.label AS channel, coalesce(m.contacts, 0) AS contacts,
           coalesce(d.sales, 0) AS sales, coalesce(d.revenue, 0)::DECIMAL(12,2) AS revenue
    FROM matched m LEFT JOIN dedup d ON d.cid = m.cid AND d.first_i = m.hit
    UNION ALL
    SELECT s.store_name, s.collected_at, s.label AS channel, 0 AS contacts,
           coalesce(s.sales, 0) AS sales, coalesce(s.revenue, 0)::DECIMAL(12,2) AS revenue
    FROM sales_raw s
    WHERE s.key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM contact_pos c WHERE c.cid = s.cid AND c.key = s.key)
)
