-- Snapshots whose score against the newest snapshot there was when they were inserted
-- differs from the score against the one just before them in time.
WITH paired AS (
    SELECT *, {'t': collected_at, 'id': snapshot_id, 'g': google_contacts, 'm': meta_contacts, 'p': group_contacts,
               's': sales, 'r': revenue::DOUBLE} AS own
    FROM snapshots
), compared AS (
    SELECT *, max(own) OVER (PARTITION BY store_id ORDER BY snapshot_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS there,
           lag(own) OVER (PARTITION BY store_id ORDER BY collected_at, snapshot_id) AS prev
    FROM paired
), scored AS (
    SELECT *, list_transform([there, prev], lambda b: list_sum(list_transform([
        {'now': own.g::DOUBLE, 'was': b.g::DOUBLE, 'severe': -25, 'high': 25, 'low': 12},
        {'now': own.m::DOUBLE, 'was': b.m::DOUBLE, 'severe': -25, 'high': 20, 'low': 10},
        {'now': own.p::DOUBLE, 'was': b.p::DOUBLE, 'severe': -25, 'high': 15, 'low': 7},
        {'now': own.s::DOUBLE, 'was': b.s::DOUBLE, 'severe': -20, 'high': 25, 'low': 12},
        {'now': own.r, 'was': b.r, 'severe': -20, 'high': 15, 'low': 7}
    ], lambda c: CASE WHEN coalesce(c.was, 0) = 0 THEN 0
                      WHEN (coalesce(c.now, 0) - c.was) / c.was * 100 < c.severe THEN c.high
                      WHEN (coalesce(c.now, 0) - c.was) / c.was * 100 < -10 THEN c.low ELSE 0 END))::DOUBLE) AS points
    FROM compared
), judged AS (
    SELECT *, list_transform(points, lambda x: CASE WHEN goal_met = false THEN greatest(x, 50.0) ELSE x END) AS scores
    FROM scored
), levels AS (
    SELECT *, list_transform(scores, lambda x: CASE WHEN x >= 50 THEN 'vermelho' WHEN x >= 20 THEN 'amarelo' ELSE 'verde' END) AS level_of
    FROM judged
)
SELECT snapshot_id, store_id, there.id AS compared_with, prev.id AS previous_id,
       scores[1] AS frozen_score, level_of[1] AS frozen_level, scores[2] AS score, level_of[2] AS level
FROM levels
WHERE scores[1] <> scores[2]
