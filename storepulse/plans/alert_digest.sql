-- One printable line per newly ingested snapshot: level, padded store name, score and alerts.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    WITH names AS (SELECT store_name, min(store_id) AS store_id FROM stores GROUP BY store_name),
    landed AS (
        SELECT DISTINCT n.store_id, c.store_name, c.collected_at, c.period_start, c.period_end,
               c.google_contacts, c.meta_contacts, c.group_contacts, c.contacts,
               CASE WHEN c.sales = 0 THEN coalesce(list_sum(list_transform(c.sales_channels, lambda e: e.sales)), 0) ELSE c.sales END AS sales, CASE WHEN c.revenue = 0 THEN coalesce(list_sum(list_transform(c.sales_channels, lambda e: e.revenue)), 0) ELSE c.revenue END::DECIMAL(12,2) AS revenue
        FROM captures c JOIN names n ON n.store_name = c.store_name
        WHERE (c.error IS NULL OR c.error = '')
    ),
    fresh AS (
        SELECT l.*,
               NOT (coalesce(st.sales_goal > 0 AND l.sales < st.sales_goal, false)
                    OR coalesce(st.revenue_goal > 0 AND l.revenue < st.revenue_goal, false)) AS goal_met
        FROM landed l JOIN stores st ON st.store_id = l.store_id
        WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.store_id = l.store_id AND s.collected_at = l.collected_at)
    ),
    pool AS (
        SELECT store_id, collected_at, snapshot_id, google_contacts, meta_contacts, group_contacts, sales, revenue
        FROM snapshots
        UNION ALL
        SELECT store_id, collected_at, NULL, google_contacts, meta_contacts, group_contacts, sales, revenue FROM fresh
    ),
    paired AS (
        SELECT f.*,
               coalesce(f.google_contacts, 0)::DOUBLE AS g, coalesce(f.meta_contacts, 0)::DOUBLE AS m,
               coalesce(f.group_contacts, 0)::DOUBLE AS p, coalesce(f.sales, 0)::DOUBLE AS s,
               coalesce(f.revenue, 0)::DOUBLE AS r,
               coalesce(prev.google_contacts, 0)::DOUBLE AS g0, coalesce(prev.meta_contacts, 0)::DOUBLE AS m0,
               coalesce(prev.group_contacts, 0)::DOUBLE AS p0, coalesce(prev.sales, 0)::DOUBLE AS s0,
               coalesce(prev.revenue, 0)::DOUBLE AS r0
        FROM fresh f
        LEFT JOIN LATERAL (
            SELECT * FROM pool
            WHERE pool.store_id = f.store_id AND pool.collected_at < f.collected_at
            ORDER BY pool.collected_at DESC, pool.snapshot_id DESC NULLS FIRST
            LIMIT 1
        ) prev ON true
    ),
    changes AS (
        SELECT *,
               CASE WHEN g0 = 0 THEN 0 ELSE (g - g0) / g0 * 100 END AS cg,
               CASE WHEN m0 = 0 THEN 0 ELSE (m - m0) / m0 * 100 END AS cm,
               CASE WHEN p0 = 0 THEN 0 ELSE (p - p0) / p0 * 100 END AS cp,
               CASE WHEN s0 = 0 THEN 0 ELSE (s - s0) / s0 * 100 END AS cs,
               CASE WHEN r0 = 0 THEN 0 ELSE (r - r0) / r0 * 100 END AS cr
        FROM paired
    ),
    points AS (
        SELECT *,
               (CASE WHEN cg < -25 THEN 25 WHEN cg < -10 THEN 12 ELSE 0 END
                + CASE WHEN cm < -25 THEN 20 WHEN cm < -10 THEN 10 ELSE 0 END
                + CASE WHEN cp < -25 THEN 15 WHEN cp < -10 THEN 7 ELSE 0 END
                + CASE WHEN cs < -20 THEN 25 WHEN cs < -10 THEN 12 ELSE 0 END
                + CASE WHEN cr < -20 THEN 15 WHEN cr < -10 THEN 7 ELSE 0 END)::DOUBLE AS base_score,
               list_filter([
                   CASE WHEN cg < -25 THEN 'Google caiu ' || printf('%.1f', abs(cg)) || '%' END,
                   CASE WHEN cm < -25 THEN 'Facebook caiu ' || printf('%.1f', abs(cm)) || '%' END,
                   CASE WHEN cp < -25 THEN 'Grupos caiu ' || printf('%.1f', abs(cp)) || '%' END,
                   CASE WHEN cs < -20 THEN 'Vendas cairam ' || printf('%.1f', abs(cs)) || '%' END,
                   CASE WHEN cr < -20 THEN 'Receita caiu ' || printf('%.1f', abs(cr)) || '%' END
               ], lambda a: a IS NOT NULL) AS base_alerts
        FROM changes
    ),
    scored AS (
        SELECT *,
               round(cg, 2) AS google_change, round(cm, 2) AS meta_change, round(cp, 2) AS group_change,
               round(cs, 2) AS sales_change, round(cr, 2) AS revenue_change,
               CASE WHEN NOT goal_met THEN greatest(base_score, 50.0) ELSE base_score END AS score,
               CASE WHEN NOT goal_met OR base_score >= 50 THEN 'vermelho'
                    WHEN base_score >= 20 THEN 'amarelo' ELSE 'verde' END AS level,
               CASE WHEN NOT goal_met THEN list_append(base_alerts, 'Meta semanal nao atingida')
                    ELSE base_alerts END AS alerts
        FROM points
    )
    SELECT store_id, collected_at,
           '  [' || rpad(upper(level), 8, ' ') || '] '
               || CASE WHEN length(store_name) >= 40 THEN store_name ELSE rpad(store_name, 40, ' ') END
               || ' Score: ' || lpad(printf('%.1f', score), 5, ' ') || ' | '
               || CASE WHEN len(alerts) = 0 THEN 'OK' ELSE array_to_string(alerts, ' | ') END AS line
    FROM scored
)
