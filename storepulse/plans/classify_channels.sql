-- Every distinct stored raw channel label with its family and number of rows.
SELECT channel, CASE WHEN contains(lower(channel), 'google') THEN 'Google' WHEN contains(lower(channel), 'facebook') OR contains(lower(channel), 'instagram') OR contains(lower(channel), 'meta') THEN 'Meta' WHEN contains(lower(channel), 'grupo') OR contains(lower(channel), 'oferta') OR contains(lower(channel), 'group') THEN 'Grupos' ELSE channel END AS family, count(*)::BIGINT AS rows
FROM snapshot_channels GROUP BY channel
