-- The 20 newest collection weeks with id, reverse week label, done-of-total text and status.
WITH weeks AS (
    SELECT date_trunc('week', timezone('UTC', collected_at))::DATE AS week_start,
           max(period_end) AS last_period_end, max(collected_at) AS last_collected,
           count(DISTINCT store_id)::BIGINT AS stores, count(*)::BIGINT AS done
    FROM snapshots GROUP BY 1
),
newest AS (
    SELECT *, row_number() OVER (ORDER BY week_start DESC) - 1 AS i, count(*) OVER () AS n
    FROM weeks QUALIFY row_number() OVER (ORDER BY week_start DESC) <= 20
)
SELECT (i + 1)::INTEGER AS id, week_start,
       'Semana ' || (least(n, 20) - i) || ' — ' || strftime(week_start, '%d/%m/%Y') || ' a '
           || strftime(last_period_end, '%d/%m/%Y') AS label,
       stores AS total,
       CASE WHEN done = 0 THEN stores ELSE done END AS done,
       (CASE WHEN done = 0 THEN stores ELSE done END) || '/' || stores AS progress,
       CASE WHEN (CASE WHEN done = 0 THEN stores ELSE done END) = stores THEN 'Concluido'
            WHEN done > 0 THEN 'Parcial' ELSE 'Erro' END AS status
FROM newest
