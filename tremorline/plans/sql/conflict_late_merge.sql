WITH incoming AS (SELECT DISTINCT * FROM (${feed_conflicts})),
stored AS (SELECT DISTINCT * FROM raw_conflict_events),
merged AS (
    SELECT *, if(global_event_id IN (SELECT global_event_id FROM stored), 'updated', 'inserted') AS merge_action
    FROM incoming
    UNION ALL
    SELECT *, 'kept' FROM stored WHERE global_event_id NOT IN (SELECT global_event_id FROM incoming)
)
SELECT global_event_id, event_date, event_type, action_country, num_mentions, num_sources, num_articles, avg_tone,
       pipeline_date, merge_action
FROM merged
