SELECT source, event_id, event_type, alert_level, event_name, latitude, longitude,
       min(pipeline_date) OVER disaster AS first_seen, max(pipeline_date) OVER disaster AS last_seen,
       count(DISTINCT pipeline_date) OVER disaster AS days_seen
FROM (${stg_disaster_events})
WHERE event_id NOT IN ('UNKNOWN', 'USGS_UNKNOWN')
WINDOW disaster AS (PARTITION BY source, event_id)
QUALIFY row_number() OVER (
    PARTITION BY source, event_id
    ORDER BY pipeline_date DESC, ingested_at DESC, event_type DESC NULLS LAST, alert_level DESC NULLS LAST,
             event_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
