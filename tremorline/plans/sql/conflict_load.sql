SELECT * FROM raw_conflict_events WHERE pipeline_date <> DATE '2025-06-30'
UNION ALL
SELECT * FROM (${feed_conflicts}) WHERE pipeline_date = DATE '2025-06-30'
