-- The newest change in sales of each active store and channel family: what the change in
-- contacts gives at the earlier sales per contact, and the rest.
WITH placed AS (
    SELECT s.store_id, s.snapshot_id,
           row_number() OVER (PARTITION BY s.store_id ORDER BY s.collected_at DESC, s.snapshot_id DESC) AS place
    FROM snapshots s
    WHERE s.collected_at <= TIMESTAMPTZ '2027-01-04 00:00:00+00'
      AND s.store_id IN (SELECT store_id FROM stores WHERE active)
), sums AS (
    SELECT p.store_id,
           CASE WHEN contains(lower(c.channel), 'google') THEN 'Google' WHEN contains(lower(c.channel), 'facebook') OR contains(lower(c.channel), 'instagram') OR contains(lower(c.channel), 'meta') THEN 'Meta' WHEN contains(lower(c.channel), 'grupo') OR contains(lower(c.channel), 'oferta') OR contains(lower(c.channel), 'group') THEN 'Grupos' ELSE c.channel END AS family,
           coalesce(sum(c.contacts) FILTER (place = 2), 0)::BIGINT AS contacts_before,
           coalesce(sum(c.contacts) FILTER (place = 1), 0)::BIGINT AS contacts_now,
           coalesce(sum(c.sales) FILTER (place = 2), 0)::BIGINT AS sales_before,
           coalesce(sum(c.sales) FILTER (place = 1), 0)::BIGINT AS sales_now
    FROM placed p
    JOIN snapshot_channels c ON c.snapshot_id = p.snapshot_id
    WHERE place <= 2 AND p.store_id IN (SELECT store_id FROM placed WHERE place = 2)
    GROUP BY 1, 2
), changes AS (
    SELECT *, (contacts_now - contacts_before)::HUGEINT * sales_before AS share FROM sums
), effects AS (
    -- Whole hundredths, rounded half-up away from zero.
    SELECT * EXCLUDE (share),
           CASE WHEN contacts_before = 0 THEN (sales_now - sales_before)::DECIMAL(22,2)
                ELSE ((sign(share) * ((200 * abs(share) + contacts_before) // (2 * contacts_before)))::BIGINT::DECIMAL(19,0)
                      * 0.01::DECIMAL(3,2))::DECIMAL(22,2) END AS traffic_effect
    FROM changes
)
SELECT *, (sales_now - sales_before - traffic_effect)::DECIMAL(22,2) AS conversion_effect
FROM effects
