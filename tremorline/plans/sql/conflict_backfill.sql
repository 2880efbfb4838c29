SELECT * FROM raw_conflict_events WHERE pipeline_date NOT BETWEEN DATE '2025-06-28' AND DATE '2025-07-18'
UNION ALL
SELECT * FROM (${feed_conflicts}) WHERE pipeline_date BETWEEN DATE '2025-06-28' AND DATE '2025-07-18'
