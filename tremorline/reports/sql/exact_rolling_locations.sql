-- The true figures that approx_rolling_locations estimates.
WITH events AS (${conflict_events})
SELECT country_code, days.event_date, count(*) AS events, count(DISTINCT location_name) AS locations
FROM (SELECT DISTINCT country_code, event_date FROM events) days
JOIN events USING (country_code)
WHERE days.event_date - events.event_date BETWEEN 0 AND 27
GROUP BY ALL
