SELECT table_name, pipeline_date, coalesce(row_count, 0) AS row_count
FROM (SELECT table_name, DATE '2025-06-28' + unnest(range(21))::INT AS pipeline_date FROM (${daily_tasks}))
LEFT JOIN (SELECT table_name, pipeline_date, count(*) AS row_count FROM (${new_raw_rows}) GROUP BY ALL)
    USING (table_name, pipeline_date)
