-- Per store, Monday-based week and channel family: contacts, sales, revenue and snapshots.
SELECT s.store_id, date_trunc('week', timezone('UTC', s.collected_at))::DATE AS week_start,
       CASE WHEN contains(lower(c.channel), 'google') THEN 'Google' WHEN contains(lower(c.channel), 'facebook') OR contains(lower(c.channel), 'instagram') OR contains(lower(c.channel), 'meta') THEN 'Meta' WHEN contains(lower(c.channel), 'grupo') OR contains(lower(c.channel), 'oferta') OR contains(lower(c.channel), 'group') THEN 'Grupos' ELSE c.channel END AS family,
       sum(c.contacts)::BIGINT AS contacts, sum(coalesce(c.sales, 0))::BIGINT AS sales,
       sum(coalesce(c.revenue, 0))::DECIMAL(22,2) AS revenue,
       count(DISTINCT c.snapshot_id)::BIGINT AS snapshots
FROM snapshot_channels c JOIN snapshots s ON s.snapshot_id = c.snapshot_id
GROUP BY 1, 2, 3
