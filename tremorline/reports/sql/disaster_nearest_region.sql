WITH disasters AS (
    SELECT DISTINCT ON (source, event_id) source, event_id, latitude, longitude FROM (${located_disasters})
    ORDER BY pipeline_date DESC, ingested_at DESC, latitude DESC, longitude DESC
),
nearest AS (
    SELECT DISTINCT ON (source, event_id) source, event_id, region_id, commodities_affected,
           ${great_circle_km} AS distance_km
    FROM disasters a, monitored_regions b
    WHERE distance_km <= 300
    ORDER BY distance_km, region_id
)
SELECT * FROM disasters LEFT JOIN nearest USING (source, event_id)
