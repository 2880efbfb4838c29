WITH days AS (
    SELECT event_id, pipeline_date, max(${alert_score:alert_level}) AS score
    FROM raw_disaster_events
    WHERE source = 'GDACS' AND event_id <> 'UNKNOWN'
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(score) OVER (PARTITION BY event_id ORDER BY pipeline_date) AS previous_score
    FROM days
    QUALIFY previous_score IS DISTINCT FROM score
),
periods AS (
    SELECT *, pipeline_date AS valid_from,
           lead(pipeline_date) OVER (PARTITION BY event_id ORDER BY pipeline_date) AS valid_to
    FROM changes
)
SELECT event_id, valid_from, valid_to,
       (SELECT max(pipeline_date) FROM days
        WHERE days.event_id = periods.event_id AND (valid_to IS NULL OR days.pipeline_date < valid_to)) AS last_seen,
       score, previous_score
FROM periods
