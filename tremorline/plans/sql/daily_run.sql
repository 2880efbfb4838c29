WITH kept AS (
    SELECT table_name, sum(row_count) AS kept_rows
    FROM (${load_metrics})
    WHERE NOT (table_name = 'raw_conflict_events' AND pipeline_date = DATE '2025-07-01')
    GROUP BY table_name
)
SELECT task, if(count(pipeline_date) > 0 OR task = 'conflicts', 'success', 'no_data') AS status,
       count(pipeline_date) AS records, (records + coalesce(kept_rows, 0))::BIGINT AS table_rows
FROM (${daily_tasks})
LEFT JOIN (FROM (${new_raw_rows}) WHERE pipeline_date = DATE '2025-07-01') USING (table_name)
LEFT JOIN kept USING (table_name)
GROUP BY task, kept_rows
