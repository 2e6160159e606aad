-- Contacts per label from each capture's pie chart data: the label is the first truthy of
-- nome, name, label and the count the first truthy of total, value, count; a repeated label
-- keeps its last count at its first position.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH pies AS (
        SELECT store_name, collected_at, seq, body::JSON AS j
        FROM chart_data WHERE chart = 'pie' AND json_valid(body)
    ),
    items AS (
        SELECT store_name, collected_at, seq, unnest(j -> '$[*]') AS item, generate_subscripts(j -> '$[*]', 1) AS pos
        FROM pies WHERE json_type(j) = 'ARRAY'
    ),
    fields AS (
        SELECT store_name, collected_at, seq::BIGINT * 1000000 + pos AS ord,
               CASE WHEN CASE json_type(item, '$.nome') WHEN 'VARCHAR' THEN (item ->> '$.nome') <> '' WHEN 'BIGINT' THEN (item ->> '$.nome')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.nome')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.nome')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.nome')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN item ->> '$.nome'
                    WHEN CASE json_type(item, '$.name') WHEN 'VARCHAR' THEN (item ->> '$.name') <> '' WHEN 'BIGINT' THEN (item ->> '$.name')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.name')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.name')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.name')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN item ->> '$.name'
                    WHEN CASE json_type(item, '$.label') WHEN 'VARCHAR' THEN (item ->> '$.label') <> '' WHEN 'BIGINT' THEN (item ->> '$.label')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.label')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.label')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.label')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN item ->> '$.label' END AS label,
               CASE WHEN CASE json_type(item, '$.total') WHEN 'VARCHAR' THEN (item ->> '$.total') <> '' WHEN 'BIGINT' THEN (item ->> '$.total')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.total')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.total')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.total')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN try_cast(item ->> '$.total' AS DOUBLE)
                    WHEN CASE json_type(item, '$.value') WHEN 'VARCHAR' THEN (item ->> '$.value') <> '' WHEN 'BIGINT' THEN (item ->> '$.value')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.value')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.value')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.value')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN try_cast(item ->> '$.value' AS DOUBLE)
                    WHEN CASE json_type(item, '$.count') WHEN 'VARCHAR' THEN (item ->> '$.count') <> '' WHEN 'BIGINT' THEN (item ->> '$.count')::DOUBLE <> 0 WHEN 'UBIGINT' THEN (item ->> '$.count')::DOUBLE <> 0 WHEN 'DOUBLE' THEN (item ->> '$.count')::DOUBLE <> 0 WHEN 'BOOLEAN' THEN (item ->> '$.count')::BOOLEAN WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END THEN try_cast(item ->> '$.count' AS DOUBLE) END AS n
        FROM items WHERE json_type(item) = 'OBJECT'
    ),
    kept AS (SELECT store_name, collected_at, ord, label, trunc(n)::BIGINT AS contacts FROM fields
             WHERE label IS NOT NULL AND n > 0),
    deduped AS (
        SELECT store_name, collected_at, label, min(ord) AS first_ord, arg_max(contacts, ord) AS contacts
        FROM kept GROUP BY store_name, collected_at, label
    )
    SELECT store_name, collected_at,
           (row_number() OVER (PARTITION BY store_name, collected_at ORDER BY first_ord) - 1)::INTEGER AS position,
           label, contacts
    FROM deduped
)
