-- Actions of a registry merge, counted: entries are taken in file order; inactive ones
-- (ativa false) are dropped; a blank or missing name is skipped; the first entry of an unknown
-- trimmed name inserts a store; the first entry carrying a secret fills a store that has none
-- (an existing one, matched by exact name with the lowest id, or one inserted without a
-- secret); every other entry is ignored.
WITH entries AS (
    SELECT row_number() OVER () AS ord, nome, senha, ativa FROM registry_entries
),
active AS (
    SELECT ord, regexp_replace(nome, '^[\s\pZ\x{85}]+|[\s\pZ\x{85}]+$', '', 'g') AS name,
           CASE WHEN senha <> '' THEN senha END AS secret
    FROM entries WHERE ativa IS NULL OR ativa
),
named AS (SELECT * FROM active WHERE coalesce(name, '') <> ''),
existing AS (
    SELECT store_name AS name, arg_min(secret, store_id) AS old_secret, min(store_id) AS store_id
    FROM stores GROUP BY store_name
),
per_name AS (
    SELECT name, min(ord) AS first_ord,
           arg_min(secret IS NULL, ord) AS first_blank,
           min(ord) FILTER (WHERE secret IS NOT NULL) AS first_secret_ord
    FROM named GROUP BY name
),
acted AS (
    SELECT CASE WHEN e.store_id IS NULL AND n.ord = p.first_ord THEN 'inserted'
                WHEN ((e.store_id IS NULL AND p.first_blank) OR (e.store_id IS NOT NULL AND e.old_secret IS NULL))
                     AND n.ord = p.first_secret_ord THEN 'updated'
                ELSE 'ignored' END AS action
    FROM named n JOIN per_name p USING (name) LEFT JOIN existing e USING (name)
    UNION ALL
    SELECT 'skipped' FROM active WHERE coalesce(name, '') = ''
),
kinds AS (SELECT * FROM (VALUES ('inserted'), ('updated'), ('ignored'), ('skipped')) k(action))
SELECT k.action, count(a.action)::BIGINT AS entries
FROM kinds k LEFT JOIN acted a USING (action)
GROUP BY k.action
