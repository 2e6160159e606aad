-- Contacts, sales and revenue per channel family over active stores' newest snapshots.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY collected_at DESC, snapshot_id DESC) AS rn
        FROM snapshots
        WHERE collected_at <= TIMESTAMPTZ '2027-01-04 00:00:00+00'
    ) WHERE rn = 1
)
SELECT CASE WHEN contains(lower(c.channel), 'google') THEN 'Google' WHEN contains(lower(c.channel), 'facebook') OR contains(lower(c.channel), 'instagram') OR contains(lower(c.channel), 'meta') THEN 'Meta' WHEN contains(lower(c.channel), 'grupo') OR contains(lower(c.channel), 'oferta') OR contains(lower(c.channel), 'group') THEN 'Grupos' ELSE c.channel END AS family,
       sum(c.contacts)::BIGINT AS contacts, sum(coalesce(c.sales, 0))::BIGINT AS sales,
       sum(coalesce(c.revenue, 0))::DECIMAL(22,2) AS revenue
FROM latest l
JOIN stores st ON st.store_id = l.store_id AND st.active
JOIN snapshot_channels c ON c.snapshot_id = l.snapshot_id
GROUP BY 1
