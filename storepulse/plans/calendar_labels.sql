-- Week, month and display labels of every snapshot's dates.
SELECT snapshot_id,
       date_trunc('week', timezone('UTC', collected_at))::DATE AS week_start,
       strftime(timezone('UTC', collected_at), '%Y-%m') AS month,
       coalesce(strftime(period_start, '%d %b'), '') AS start_label,
       coalesce(strftime(period_end, '%d %b'), '') AS end_label,
       strftime(period_start, '%d/%m/%Y') || ' a ' || strftime(period_end, '%d/%m/%Y') AS period_text
FROM snapshots
