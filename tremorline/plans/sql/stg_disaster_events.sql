SELECT event_id, ${clean_code:event_type} AS event_type, ${clean_code:alert_level} AS alert_level,
       ${alert_score:alert_level} AS alert_severity_score, * EXCLUDE (event_id, event_type, alert_level)
FROM raw_disaster_events
WHERE event_id IS NOT NULL
