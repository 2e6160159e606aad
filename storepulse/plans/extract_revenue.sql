-- Revenue of each capture: the first 'R$' amount in its page text (tags removed), read as BRL
-- money; 0 when there is none.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_name, collected_at,
           coalesce(try_cast(replace(regexp_replace(regexp_extract(regexp_replace(html, '<[^>]*>', '', 'g'), 'R\$[\s\pZ\x{85}]*[0-9.,]+', 0), '[R$.]|[\s\pZ\x{85}]', '', 'g'), ',', '.') AS DECIMAL(12,2)), 0)::DECIMAL(12,2)
               AS revenue
    FROM dashboard_pages
)
