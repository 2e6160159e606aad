-- Per store and calendar month: snapshots, those that met the goal, and their share in percent.
SELECT store_id, strftime(timezone('UTC', collected_at), '%Y-%m') AS month, count(*)::BIGINT AS snapshots,
       count(*) FILTER (WHERE goal_met)::BIGINT AS goals_met,
       round((count(*) FILTER (WHERE goal_met))::DECIMAL(38,10) / count(*) * 100, 1)::DOUBLE AS hit_rate
FROM snapshots GROUP BY ALL
