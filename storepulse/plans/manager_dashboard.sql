-- The dashboard figures of every active manager's active stores (newest snapshot of each as of
-- 2027-01-04 UTC): totals, store and alert counts, last update, mean conversion, channel mix.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', last_update) AS last_update)
FROM (
    WITH scored AS (
        SELECT s.snapshot_id, s.store_id, s.goal_met,
               coalesce(s.google_contacts, 0)::DOUBLE AS g, coalesce(s.meta_contacts, 0)::DOUBLE AS m,
               coalesce(s.group_contacts, 0)::DOUBLE AS p, coalesce(s.sales, 0)::DOUBLE AS sa,
               coalesce(s.revenue, 0)::DOUBLE AS r,
               lag(coalesce(s.google_contacts, 0)::DOUBLE) OVER w AS g0,
               lag(coalesce(s.meta_contacts, 0)::DOUBLE) OVER w AS m0,
               lag(coalesce(s.group_contacts, 0)::DOUBLE) OVER w AS p0,
               lag(coalesce(s.sales, 0)::DOUBLE) OVER w AS sa0,
               lag(coalesce(s.revenue, 0)::DOUBLE) OVER w AS r0
        FROM snapshots s
        WINDOW w AS (PARTITION BY s.store_id ORDER BY s.collected_at, s.snapshot_id)
    ),
    points AS (
        SELECT snapshot_id, goal_met,
               (CASE WHEN coalesce(g0, 0) <> 0 AND (g - g0) / g0 * 100 < -25 THEN 25
                     WHEN coalesce(g0, 0) <> 0 AND (g - g0) / g0 * 100 < -10 THEN 12 ELSE 0 END
                + CASE WHEN coalesce(m0, 0) <> 0 AND (m - m0) / m0 * 100 < -25 THEN 20
                       WHEN coalesce(m0, 0) <> 0 AND (m - m0) / m0 * 100 < -10 THEN 10 ELSE 0 END
                + CASE WHEN coalesce(p0, 0) <> 0 AND (p - p0) / p0 * 100 < -25 THEN 15
                       WHEN coalesce(p0, 0) <> 0 AND (p - p0) / p0 * 100 < -10 THEN 7 ELSE 0 END
                + CASE WHEN coalesce(sa0, 0) <> 0 AND (sa - sa0) / sa0 * 100 < -20 THEN 25
                       WHEN coalesce(sa0, 0) <> 0 AND (sa - sa0) / sa0 * 100 < -10 THEN 12 ELSE 0 END
                + CASE WHEN coalesce(r0, 0) <> 0 AND (r - r0) / r0 * 100 < -20 THEN 15
                       WHEN coalesce(r0, 0) <> 0 AND (r - r0) / r0 * 100 < -10 THEN 7 ELSE 0 END) AS base_score
        FROM scored
    ),
    levels AS (
        SELECT snapshot_id,
               CASE WHEN goal_met = false OR base_score >= 50 THEN 'vermelho'
                    WHEN base_score >= 20 THEN 'amarelo' ELSE 'verde' END AS level
        FROM points
    ),
    latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY collected_at DESC, snapshot_id DESC) AS rn
            FROM snapshots
            WHERE collected_at <= TIMESTAMPTZ '2027-01-04 00:00:00+00'
        ) WHERE rn = 1
    ),
    cur AS (
        SELECT l.*, st.manager_id, v.level
        FROM latest l
        JOIN stores st ON st.store_id = l.store_id AND st.active AND st.manager_id IS NOT NULL
        JOIN levels v ON v.snapshot_id = l.snapshot_id
    ),
    totals AS (
        SELECT manager_id, sum(revenue)::DECIMAL(22,2) AS revenue, sum(contacts)::BIGINT AS contacts,
               sum(sales)::BIGINT AS sales, count(*)::BIGINT AS stores,
               count(*) FILTER (WHERE level = 'vermelho')::BIGINT AS red,
               count(*) FILTER (WHERE level = 'amarelo')::BIGINT AS yellow,
               max(collected_at) AS last_update,
               ((2 * sum(CASE WHEN contacts > 0 THEN (round(sales::DOUBLE / contacts * 100, 2) * 100)::BIGINT END) + count(*) FILTER (WHERE contacts > 0)) // (2 * count(*) FILTER (WHERE contacts > 0)))::DOUBLE / 100 AS mean_conversion
        FROM cur GROUP BY manager_id
    ),
    fam AS (
        SELECT cur.manager_id,
               CASE WHEN contains(lower(c.channel), 'google') THEN 'Google'
                    WHEN contains(lower(c.channel), 'facebook') OR contains(lower(c.channel), 'instagram')
                         OR contains(lower(c.channel), 'meta') THEN 'Meta'
                    WHEN contains(lower(c.channel), 'grupo') OR contains(lower(c.channel), 'oferta')
                         OR contains(lower(c.channel), 'group') THEN 'Grupos'
                    ELSE c.channel END AS family,
               sum(c.contacts)::BIGINT AS contacts, sum(coalesce(c.sales, 0))::BIGINT AS sales,
               sum(coalesce(c.revenue, 0))::DECIMAL(22,2) AS revenue
        FROM cur JOIN snapshot_channels c ON c.snapshot_id = cur.snapshot_id
        GROUP BY 1, 2
    ),
    mix AS (
        SELECT manager_id, list({'family': family, 'contacts': contacts, 'sales': sales, 'revenue': revenue}
                                ORDER BY contacts DESC, family) AS channels
        FROM fam GROUP BY manager_id
    )
    SELECT m.manager_id, m.manager_name,
           coalesce(t.revenue, 0)::DECIMAL(22,2) AS revenue, coalesce(t.contacts, 0)::BIGINT AS contacts,
           coalesce(t.sales, 0)::BIGINT AS sales, coalesce(t.stores, 0)::BIGINT AS stores,
           coalesce(t.red, 0)::BIGINT AS red, coalesce(t.yellow, 0)::BIGINT AS yellow, t.last_update,
           coalesce(t.mean_conversion, 0.0)::DOUBLE AS mean_conversion, coalesce(x.channels, []) AS channels
    FROM managers m
    LEFT JOIN totals t ON t.manager_id = m.manager_id
    LEFT JOIN mix x ON x.manager_id = m.manager_id
    WHERE m.active
)
