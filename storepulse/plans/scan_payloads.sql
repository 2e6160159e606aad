-- Usable JSON responses (status 200, a json content type), sales-channel ones tagged dedicated.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_name, collected_at, seq, url,
           CASE WHEN contains(url, 'sales-by-source-channel') THEN 'dedicated' ELSE 'generic' END AS kind,
           body
    FROM payloads
    WHERE status = 200 AND contains(content_type, 'json')
)
