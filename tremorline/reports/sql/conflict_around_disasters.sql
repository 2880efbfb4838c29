WITH disasters AS (
    SELECT DISTINCT ON (source, event_id) source, event_id, pipeline_date AS first_seen,
           floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon
    FROM (${located_disasters})
    ORDER BY pipeline_date, ingested_at, latitude, longitude
)
SELECT disasters.*, count(*) FILTER (first_seen - event_date BETWEEN 1 AND 7) AS events_before,
       count(*) FILTER (event_date - first_seen BETWEEN 1 AND 7) AS events_after
FROM disasters
LEFT JOIN (${conflict_events}) ON floor(action_lat) = cell_lat AND floor(action_lon) = cell_lon
GROUP BY 1, 2, 3, 4, 5
