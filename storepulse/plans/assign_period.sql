-- Each capture's business period checked against its run date: seven days back to the run date.
-- Timestamps are returned as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', collected_at) AS collected_at)
FROM (
    SELECT store_name, collected_at,
           (timezone('UTC', collected_at)::DATE - INTERVAL 7 DAY)::DATE AS expected_start,
           timezone('UTC', collected_at)::DATE AS expected_end,
           period_start = (timezone('UTC', collected_at)::DATE - INTERVAL 7 DAY)::DATE
               AND period_end = timezone('UTC', collected_at)::DATE AS ok,
           strftime((timezone('UTC', collected_at)::DATE - INTERVAL 7 DAY)::DATE, '%d/%m/%Y') || ' a '
               || strftime(timezone('UTC', collected_at)::DATE, '%d/%m/%Y') AS period_text
    FROM captures
)
