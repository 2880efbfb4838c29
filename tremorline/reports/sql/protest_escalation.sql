WITH events AS (SELECT * FROM (${conflict_events}) WHERE location_name <> '')
SELECT p.global_event_id, p.location_name, p.event_date, count(v.global_event_id) AS violent_events,
       first(v.global_event_id ORDER BY v.event_date, v.global_event_id) AS first_violent_id,
       min(v.event_date - p.event_date)::INT AS days_to_violence
FROM events p
LEFT JOIN (FROM events WHERE event_type IN ('ASSAULT', 'FIGHT', 'MASS_VIOLENCE')) v
    ON v.location_name = p.location_name AND v.event_date BETWEEN p.event_date + 1 AND p.event_date + 7
WHERE p.event_type = 'PROTEST'
GROUP BY p.global_event_id, p.location_name, p.event_date
