-- Per Monday-based collection week: latest period end and time, distinct stores, rows done.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', last_collected) AS last_collected)
FROM (
    WITH weeks AS (
        SELECT date_trunc('week', timezone('UTC', collected_at))::DATE AS week_start,
               max(period_end) AS last_period_end, max(collected_at) AS last_collected,
               count(DISTINCT store_id)::BIGINT AS stores, count(*)::BIGINT AS done
        FROM snapshots GROUP BY 1
    )
    SELECT * FROM weeks
)
