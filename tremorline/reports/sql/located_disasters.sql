-- The disaster rows that have a real id and a position on the globe.
SELECT * FROM raw_disaster_events
WHERE event_id NOT IN ('UNKNOWN', 'USGS_UNKNOWN') AND abs(latitude) <= 90 AND abs(longitude) <= 180
