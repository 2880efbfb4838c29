WITH events AS (
    SELECT *, action_lat AS latitude, action_lon AS longitude FROM (${conflict_events})
    WHERE abs(action_lat) <= 90 AND abs(action_lon) <= 180
),
placed AS (
    SELECT DISTINCT ON (global_event_id) a.*, region_id, commodities_affected, ${great_circle_km} AS distance_km
    FROM events a, monitored_regions b
    WHERE distance_km <= 300
    ORDER BY distance_km, region_id
)
SELECT commodity, date_trunc('week', event_date)::DATE AS week_start, count(DISTINCT region_id) AS regions,
       count(*) AS events, count(*) FILTER (event_type IN ('ASSAULT', 'FIGHT', 'MASS_VIOLENCE')) AS violent_events,
       min(distance_km) AS nearest_km
FROM (
    SELECT DISTINCT placed.*, lower(${trimmed:entry}) AS commodity
    FROM placed, unnest(string_split(commodities_affected, ',')) AS entries(entry))
WHERE commodity <> ''
GROUP BY commodity, week_start
