-- Each capture's channel rows from its preferred source, never mixing sources within a capture:
-- contacts from the pie chart when it has any row, else from tooltips; sales from the bar chart
-- (the first list whose first item has a text label of 2+ characters, a numeric total and a
-- price, else the payloads of points that carry a label and a price) when it has any row, else
-- from the dedicated sales payload.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH pies AS (
        SELECT store_name, collected_at, seq, body::JSON AS j
        FROM chart_data WHERE chart = 'pie' AND json_valid(body)
    ),
    pie_items AS (
        SELECT store_name, collected_at, seq, unnest(j -> '$[*]') AS item, generate_subscripts(j -> '$[*]', 1) AS pos
        FROM pies WHERE json_type(j) = 'ARRAY'
    ),
    pie_fields AS (
        SELECT store_name, collected_at, seq::BIGINT * 1000000 + pos AS ord,
               CASE WHEN CASE json_type(item, '$.nome') WHEN 'VARCHAR' THEN (item ->> '$.nome') <> '' WHEN 'BIGINT' THEN (item ->> '$.nome')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.nome')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.nome')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.nome')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN item ->> '$.nome'
                    WHEN CASE json_type(item, '$.name') WHEN 'VARCHAR' THEN (item ->> '$.name') <> '' WHEN 'BIGINT' THEN (item ->> '$.name')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.name')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.name')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.name')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN item ->> '$.name'
                    WHEN CASE json_type(item, '$.label') WHEN 'VARCHAR' THEN (item ->> '$.label') <> '' WHEN 'BIGINT' THEN (item ->> '$.label')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.label')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.label')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.label')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN item ->> '$.label' END AS label,
               CASE WHEN CASE json_type(item, '$.total') WHEN 'VARCHAR' THEN (item ->> '$.total') <> '' WHEN 'BIGINT' THEN (item ->> '$.total')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.total')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.total')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.total')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN try_cast(item ->> '$.total' AS DOUBLE)
                    WHEN CASE json_type(item, '$.value') WHEN 'VARCHAR' THEN (item ->> '$.value') <> '' WHEN 'BIGINT' THEN (item ->> '$.value')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.value')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.value')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.value')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN try_cast(item ->> '$.value' AS DOUBLE)
                    WHEN CASE json_type(item, '$.count') WHEN 'VARCHAR' THEN (item ->> '$.count') <> '' WHEN 'BIGINT' THEN (item ->> '$.count')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.count')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.count')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.count')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN try_cast(item ->> '$.count' AS DOUBLE) END AS n
        FROM pie_items WHERE json_type(item) = 'OBJECT'
    ),
    pie_kept AS (SELECT store_name, collected_at, ord, label, trunc(n)::BIGINT AS contacts FROM pie_fields
                 WHERE label IS NOT NULL AND n > 0),
    pie_first AS (
        SELECT store_name, collected_at, label, min(ord) AS first_ord, arg_max(contacts, ord) AS contacts
        FROM pie_kept GROUP BY store_name, collected_at, label
    ),
    pie AS (
        SELECT store_name, collected_at,
               (row_number() OVER (PARTITION BY store_name, collected_at ORDER BY first_ord) - 1)::INTEGER AS position,
               label, contacts
        FROM pie_first
    ),
    tip_texts AS (
        SELECT store_name, collected_at, text, min(seq) AS ord
        FROM tooltips GROUP BY store_name, collected_at, text
    ),
    tip_rows AS (
        SELECT store_name, collected_at, ord,
               regexp_replace(regexp_extract(text, '(?i)nome[:\s\pZ\x{85}]+(.+?)(?:\n|total|$)', 1), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS label,
               coalesce(try_cast(regexp_replace(regexp_extract(text, '(?i)total[:\s\pZ\x{85}]+([0-9.,]+)', 1),
                                                '[^0-9]', '', 'g') AS BIGINT), 0) AS contacts
        FROM tip_texts
    ),
    tip_kept AS (SELECT * FROM tip_rows WHERE label <> '' AND contacts > 0),
    tip_first AS (
        SELECT store_name, collected_at, label, min(ord) AS first_ord, arg_max(contacts, ord) AS contacts
        FROM tip_kept GROUP BY store_name, collected_at, label
    ),
    tip AS (
        SELECT store_name, collected_at,
               (row_number() OVER (PARTITION BY store_name, collected_at ORDER BY first_ord) - 1)::INTEGER AS position,
               label, contacts
        FROM tip_first
    ),
    bars AS (
        SELECT store_name, collected_at, seq, body::JSON AS j
        FROM chart_data WHERE chart = 'bar' AND json_valid(body)
    ),
    bar_lists AS (
        SELECT store_name, collected_at, seq, 0 AS li, j AS lst FROM bars WHERE json_type(j) = 'ARRAY'
        UNION ALL
        SELECT store_name, collected_at, seq, x.i AS li, x.e AS lst
        FROM bars, LATERAL (SELECT unnest(j -> '$[*]') AS e, generate_subscripts(j -> '$[*]', 1) AS i) x
        WHERE json_type(j) = 'ARRAY' AND json_type(x.e) = 'ARRAY'
    ),
    bar_chosen AS (
        SELECT store_name, collected_at, seq, lst FROM bar_lists
        WHERE json_type(lst, '$[0]') = 'OBJECT' AND json_type(lst, '$[0].label') = 'VARCHAR'
          AND length(lst ->> '$[0].label') >= 2 AND json_type(lst, '$[0].total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(lst, '$[0].price') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_name, collected_at, seq ORDER BY li) = 1
    ),
    bar_points AS (
        SELECT b.store_name, b.collected_at, b.seq, b.j -> '$.points' AS pts
        FROM bars b
        WHERE json_type(b.j, '$.points') = 'ARRAY'
          AND json_type(b.j, '$.points[0].payload.label') IS NOT NULL
          AND json_type(b.j, '$.points[0].payload.price') IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM bar_chosen c WHERE c.store_name = b.store_name
                          AND c.collected_at = b.collected_at AND c.seq = b.seq)
    ),
    bar_items AS (
        SELECT store_name, collected_at, seq, unnest(lst -> '$[*]') AS item, generate_subscripts(lst -> '$[*]', 1) AS pos
        FROM bar_chosen
        UNION ALL
        SELECT store_name, collected_at, seq, x.p -> '$.payload' AS item, x.i AS pos
        FROM bar_points, LATERAL (SELECT unnest(pts -> '$[*]') AS p, generate_subscripts(pts -> '$[*]', 1) AS i) x
    ),
    bar_rows AS (
        SELECT store_name, collected_at, seq::BIGINT * 1000000 + pos AS ord,
               regexp_replace(item ->> '$.label', '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS label,
               coalesce(trunc(try_cast(item ->> '$.total' AS DOUBLE)), 0)::BIGINT AS sales,
               CASE WHEN json_type(item, '$.price') = 'VARCHAR' THEN coalesce(try_cast(replace(regexp_replace(item ->> '$.price', '[R$.]|[\s\pZ\x{85}]', '', 'g'), ',', '.') AS DECIMAL(12,2)), 0)::DECIMAL(12,2)
                    WHEN json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        THEN coalesce(try_cast(item ->> '$.price' AS DECIMAL(12,2)), 0)
                    ELSE 0 END::DECIMAL(12,2) AS revenue
        FROM bar_items
        WHERE json_type(item) = 'OBJECT'
    ),
    bar_kept AS (SELECT * FROM bar_rows WHERE coalesce(label, '') <> ''),
    bar_first AS (
        SELECT store_name, collected_at, label, min(ord) AS first_ord, arg_max(sales, ord) AS sales, arg_max(revenue, ord) AS revenue
        FROM bar_kept GROUP BY store_name, collected_at, label
    ),
    bar AS (
        SELECT store_name, collected_at,
               (row_number() OVER (PARTITION BY store_name, collected_at ORDER BY first_ord) - 1)::INTEGER AS position,
               label, sales, revenue
        FROM bar_first
    ),
    dedicated_payloads AS (
        SELECT store_name, collected_at, seq, body::JSON AS j
        FROM payloads
        WHERE status = 200 AND contains(content_type, 'json') AND contains(url, 'sales-by-source-channel')
          AND json_valid(body)
    ),
    pay_lists AS (
        SELECT store_name, collected_at, seq,
               CASE WHEN json_type(j) = 'ARRAY' THEN j
                    WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' THEN j -> '$.data' END AS arr
        FROM dedicated_payloads
    ),
    pay_items AS (
        SELECT store_name, collected_at, seq, unnest(arr -> '$[*]') AS item, generate_subscripts(arr -> '$[*]', 1) AS pos
        FROM pay_lists WHERE arr IS NOT NULL
    ),
    pay_rows AS (
        SELECT store_name, collected_at, seq::BIGINT * 1000000 + pos AS ord,
               regexp_replace(item ->> '$.label', '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS label,
               coalesce(trunc(try_cast(item ->> '$.total' AS DOUBLE)), 0)::BIGINT AS sales,
               CASE WHEN json_type(item, '$.price') = 'VARCHAR' THEN coalesce(try_cast(replace(regexp_replace(item ->> '$.price', '[R$.]|[\s\pZ\x{85}]', '', 'g'), ',', '.') AS DECIMAL(12,2)), 0)::DECIMAL(12,2)
                    WHEN json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        THEN coalesce(try_cast(item ->> '$.price' AS DECIMAL(12,2)), 0)
                    ELSE 0 END::DECIMAL(12,2) AS revenue
        FROM pay_items
        WHERE json_type(item) = 'OBJECT'
    ),
    pay_kept AS (SELECT * FROM pay_rows WHERE coalesce(label, '') <> ''),
    pay_first AS (
        SELECT store_name, collected_at, label, min(ord) AS first_ord, arg_max(sales, ord) AS sales, arg_max(revenue, ord) AS revenue
        FROM pay_kept GROUP BY store_name, collected_at, label
    ),
    pay AS (
        SELECT store_name, collected_at,
               (row_number() OVER (PARTITION BY store_name, collected_at ORDER BY first_ord) - 1)::INTEGER AS position,
               label, sales, revenue
        FROM pay_first
    )
    SELECT store_name, collected_at, 'contacts' AS kind, 'chart' AS source, position, label, contacts,
           0::BIGINT AS sales, 0::DECIMAL(12,2) AS revenue
    FROM pie
    UNION ALL
    SELECT store_name, collected_at, 'contacts', 'tooltips', position, label, contacts, 0, 0
    FROM tip t
    WHERE NOT EXISTS (SELECT 1 FROM pie p WHERE p.store_name = t.store_name AND p.collected_at = t.collected_at)
    UNION ALL
    SELECT store_name, collected_at, 'sales', 'chart', position, label, 0, sales, revenue
    FROM bar
    UNION ALL
    SELECT store_name, collected_at, 'sales', 'payload', position, label, 0, sales, revenue
    FROM pay y
    WHERE NOT EXISTS (SELECT 1 FROM bar b WHERE b.store_name = y.store_name AND b.collected_at = y.collected_at)
)
