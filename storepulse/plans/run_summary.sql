-- Per landed run date (UTC): captures total, succeeded, failed and the failed stores' names.
WITH once AS (SELECT DISTINCT * FROM captures),
runs AS (
    SELECT timezone('UTC', collected_at)::DATE AS run_date, store_name,
           (error IS NOT NULL AND error <> '') AS failed
    FROM once
)
SELECT run_date, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE NOT failed)::BIGINT AS succeeded,
       count(*) FILTER (WHERE failed)::BIGINT AS failed,
       coalesce(string_agg(DISTINCT store_name, ', ' ORDER BY store_name) FILTER (WHERE failed), '')
           AS failed_stores
FROM runs GROUP BY run_date
