WITH loaded AS (
    SELECT DISTINCT table_name, pipeline_date FROM (${load_metrics}) JOIN (${daily_tasks}) USING (table_name)
),
calendar AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS pipeline_date
),
missed AS (
    SELECT *, pipeline_date - row_number() OVER (PARTITION BY table_name ORDER BY pipeline_date)::INT AS gap
    FROM (SELECT table_name, pipeline_date FROM (${daily_tasks}), calendar EXCEPT FROM loaded)
)
SELECT table_name, min(pipeline_date) AS first_date, max(pipeline_date) AS last_date, count(*)::INT AS days
FROM missed
GROUP BY table_name, gap
