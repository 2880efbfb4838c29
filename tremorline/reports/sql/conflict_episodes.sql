WITH events AS (SELECT * FROM (${conflict_events}) WHERE location_name <> ''),
days AS (SELECT DISTINCT location_name, event_date FROM events),
starts AS (
    SELECT location_name, event_date AS start_date FROM days
    WHERE NOT EXISTS (
        FROM days earlier
        WHERE earlier.location_name = days.location_name AND days.event_date - earlier.event_date BETWEEN 1 AND 3)
)
SELECT e.location_name, start_date, max(event_date) AS end_date, count(DISTINCT event_date) AS active_days,
       count(*) AS events, coalesce(sum(num_mentions), 0)::BIGINT AS mentions, min(goldstein_scale) AS worst_goldstein
FROM events e
ASOF JOIN starts s ON s.location_name = e.location_name AND e.event_date >= s.start_date
GROUP BY e.location_name, start_date
