-- Unweighted mean of per-store conversion rates (each rounded to 2 places) over active stores'
-- newest snapshots with contacts, rounded half-up to 2 places in whole cents; 0 when none qualifies.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY collected_at DESC, snapshot_id DESC) AS rn
        FROM snapshots
        WHERE collected_at <= TIMESTAMPTZ '2027-01-04 00:00:00+00'
    ) WHERE rn = 1
)
SELECT coalesce(((2 * sum(((round(l.sales::DOUBLE / l.contacts * 100, 2)) * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100, 0.0)::DOUBLE AS mean_conversion
FROM latest l
JOIN stores st ON st.store_id = l.store_id AND st.active
WHERE l.contacts > 0
