-- Contacts per label read from tooltip texts (case-insensitive 'nome: <label>' and
-- 'total: <count>'); a text repeated within a capture counts once, a repeated label keeps its
-- last count at its first position.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH texts AS (
        SELECT store_name, collected_at, text, min(seq) AS ord
        FROM tooltips GROUP BY store_name, collected_at, text
    ),
    rows AS (
        SELECT store_name, collected_at, ord,
               regexp_replace(regexp_extract(text, '(?i)nome[:\s\pZ\x{85}]+(.+?)(?:\n|total|$)', 1), '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS label,
               coalesce(try_cast(regexp_replace(regexp_extract(text, '(?i)total[:\s\pZ\x{85}]+([0-9.,]+)', 1),
                                                '[^0-9]', '', 'g') AS BIGINT), 0) AS contacts
        FROM texts
    ),
    kept AS (SELECT * FROM rows WHERE label <> '' AND contacts > 0),
    deduped AS (
        SELECT store_name, collected_at, label, min(ord) AS first_ord, arg_max(contacts, ord) AS contacts
        FROM kept GROUP BY store_name, collected_at, label
    )
    SELECT store_name, collected_at,
           (row_number() OVER (PARTITION BY store_name, collected_at ORDER BY first_ord) - 1)::INTEGER AS position,
           label, contacts
    FROM deduped
)
