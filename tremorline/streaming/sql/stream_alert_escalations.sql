WITH days AS (
    SELECT event_id, pipeline_date AS ds, max(${alert_score:alert_level}) AS score
    FROM (${decoded_disasters})
    WHERE source = 'GDACS' AND event_id <> 'UNKNOWN'
    GROUP BY ALL
)
SELECT d.event_id, d.ds, if(earlier.score IS NULL, 'new', 'escalated') AS notice, d.score,
       earlier.score AS previous_score
FROM days d
ASOF LEFT JOIN days earlier ON earlier.event_id = d.event_id AND d.ds > earlier.ds
WHERE earlier.score IS NULL OR d.score > earlier.score
