-- Google, Meta and group contacts of each capture, summed from its contact channels by family.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_name, collected_at,
           coalesce(list_sum(list_transform(list_filter(contact_channels, lambda e: (CASE WHEN contains(lower(e.label), 'google') THEN 'Google' WHEN contains(lower(e.label), 'facebook') OR contains(lower(e.label), 'instagram') OR contains(lower(e.label), 'meta') THEN 'Meta' WHEN contains(lower(e.label), 'grupo') OR contains(lower(e.label), 'oferta') OR contains(lower(e.label), 'group') THEN 'Grupos' ELSE e.label END) = 'Google'), lambda e: e.contacts)), 0)::BIGINT AS google,
           coalesce(list_sum(list_transform(list_filter(contact_channels, lambda e: (CASE WHEN contains(lower(e.label), 'google') THEN 'Google' WHEN contains(lower(e.label), 'facebook') OR contains(lower(e.label), 'instagram') OR contains(lower(e.label), 'meta') THEN 'Meta' WHEN contains(lower(e.label), 'grupo') OR contains(lower(e.label), 'oferta') OR contains(lower(e.label), 'group') THEN 'Grupos' ELSE e.label END) = 'Meta'), lambda e: e.contacts)), 0)::BIGINT AS meta,
           coalesce(list_sum(list_transform(list_filter(contact_channels, lambda e: (CASE WHEN contains(lower(e.label), 'google') THEN 'Google' WHEN contains(lower(e.label), 'facebook') OR contains(lower(e.label), 'instagram') OR contains(lower(e.label), 'meta') THEN 'Meta' WHEN contains(lower(e.label), 'grupo') OR contains(lower(e.label), 'oferta') OR contains(lower(e.label), 'group') THEN 'Grupos' ELSE e.label END) = 'Grupos'), lambda e: e.contacts)), 0)::BIGINT AS groups
    FROM captures
)
