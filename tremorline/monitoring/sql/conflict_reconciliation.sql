WITH stored AS (
    SELECT DISTINCT * FROM raw_conflict_events WHERE pipeline_date BETWEEN DATE '2025-06-28' AND DATE '2025-06-30'
),
feed AS (
    SELECT DISTINCT * FROM (${feed_conflicts}) WHERE pipeline_date BETWEEN DATE '2025-06-28' AND DATE '2025-06-30'
)
SELECT global_event_id,
       CASE WHEN s.pipeline_date IS NULL THEN 'missing'
            WHEN f.pipeline_date IS NULL THEN 'withdrawn'
            WHEN s.num_mentions IS DISTINCT FROM f.num_mentions OR s.num_sources IS DISTINCT FROM f.num_sources
              OR s.num_articles IS DISTINCT FROM f.num_articles OR s.avg_tone IS DISTINCT FROM f.avg_tone
            THEN 'changed' END AS finding,
       s.num_mentions AS stored_mentions, f.num_mentions AS feed_mentions,
       s.avg_tone AS stored_tone, f.avg_tone AS feed_tone
FROM stored s
FULL JOIN feed f USING (global_event_id)
WHERE finding IS NOT NULL
