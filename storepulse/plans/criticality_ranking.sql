-- Active stores ranked by the score of their newest snapshot (as of 2027-01-04 UTC),
-- worst first; ties share a rank and leave gaps.
WITH scored AS (
    WITH ordered AS (
        SELECT snapshot_id, store_id, goal_met,
               coalesce(google_contacts, 0)::DOUBLE AS g, coalesce(meta_contacts, 0)::DOUBLE AS m,
               coalesce(group_contacts, 0)::DOUBLE AS p, coalesce(sales, 0)::DOUBLE AS s,
               coalesce(revenue, 0)::DOUBLE AS r,
               lag(coalesce(google_contacts, 0)::DOUBLE) OVER w AS g0,
               lag(coalesce(meta_contacts, 0)::DOUBLE) OVER w AS m0,
               lag(coalesce(group_contacts, 0)::DOUBLE) OVER w AS p0,
               lag(coalesce(sales, 0)::DOUBLE) OVER w AS s0,
               lag(coalesce(revenue, 0)::DOUBLE) OVER w AS r0
        FROM snapshots
        WINDOW w AS (PARTITION BY store_id ORDER BY collected_at, snapshot_id)
    ), changes AS (
        SELECT snapshot_id, store_id, goal_met,
               CASE WHEN coalesce(g0, 0) = 0 THEN 0 ELSE (g - g0) / g0 * 100 END AS cg,
               CASE WHEN coalesce(m0, 0) = 0 THEN 0 ELSE (m - m0) / m0 * 100 END AS cm,
               CASE WHEN coalesce(p0, 0) = 0 THEN 0 ELSE (p - p0) / p0 * 100 END AS cp,
               CASE WHEN coalesce(s0, 0) = 0 THEN 0 ELSE (s - s0) / s0 * 100 END AS cs,
               CASE WHEN coalesce(r0, 0) = 0 THEN 0 ELSE (r - r0) / r0 * 100 END AS cr
        FROM ordered
    ), points AS (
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
    )
    SELECT snapshot_id, store_id,
           round(cg, 2) AS google_change, round(cm, 2) AS meta_change, round(cp, 2) AS group_change,
           round(cs, 2) AS sales_change, round(cr, 2) AS revenue_change,
           CASE WHEN goal_met = false THEN greatest(base_score, 50.0) ELSE base_score END AS score,
           CASE WHEN goal_met = false OR base_score >= 50 THEN 'vermelho'
                WHEN base_score >= 20 THEN 'amarelo' ELSE 'verde' END AS level,
           CASE WHEN goal_met = false THEN list_append(base_alerts, 'Meta semanal nao atingida')
                ELSE base_alerts END AS alerts
    FROM points
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY collected_at DESC, snapshot_id DESC) AS rn
        FROM snapshots
        WHERE collected_at <= TIMESTAMPTZ '2027-01-04 00:00:00+00'
    ) WHERE rn = 1
)
SELECT l.store_id, st.store_name, l.snapshot_id, sc.score, sc.level,
       (rank() OVER (ORDER BY sc.score DESC))::INTEGER AS rank
FROM latest l
JOIN stores st ON st.store_id = l.store_id AND st.active
JOIN scored sc ON sc.snapshot_id = l.snapshot_id
