-- Every text price in the items of dedicated sales payloads, read as BRL money: 'R', '$',
-- white space (no-break space included) and dots removed, the comma read as the decimal
-- point, 0 when the rest is not a number.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH dedicated AS (
        SELECT store_name, collected_at, seq, body::JSON AS j
        FROM payloads
        WHERE status = 200 AND contains(content_type, 'json') AND contains(url, 'sales-by-source-channel')
          AND json_valid(body)
    ),
    lists AS (
        SELECT store_name, collected_at, seq,
               CASE WHEN json_type(j) = 'ARRAY' THEN j
                    WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' THEN j -> '$.data' END AS arr
        FROM dedicated
    ),
    items AS (
        SELECT store_name, collected_at, seq, unnest(arr -> '$[*]') AS item, generate_subscripts(arr -> '$[*]', 1) AS pos
        FROM lists WHERE arr IS NOT NULL
    )
    SELECT store_name, collected_at, item ->> '$.price' AS raw, coalesce(try_cast(replace(regexp_replace(item ->> '$.price', '[R$.]|[\s\pZ\x{85}]', '', 'g'), ',', '.') AS DECIMAL(12,2)), 0)::DECIMAL(12,2) AS amount
    FROM items
    WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.price') = 'VARCHAR'
)
