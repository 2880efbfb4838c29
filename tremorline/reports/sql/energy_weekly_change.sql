WITH weeks AS (
    SELECT series_id, period_date, last(value ORDER BY ingested_at, value) AS metric_value,
           first(value ORDER BY ingested_at, value) AS first_value, count(DISTINCT value) > 1 AS revised
    FROM (${energy_rows})
    GROUP BY series_id, period_date
)
SELECT w.*,
       w.metric_value - max(earlier.metric_value) FILTER (earlier.period_date = w.period_date - 7) AS weekly_change,
       avg(earlier.metric_value) AS four_week_avg
FROM weeks w
JOIN weeks earlier ON earlier.series_id = w.series_id AND w.period_date - earlier.period_date BETWEEN 0 AND 27
GROUP BY 1, 2, 3, 4, 5
