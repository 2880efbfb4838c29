SELECT lower(${trimmed:entry}) AS commodity, date_trunc('week', observation_date)::DATE AS week_start,
       count(DISTINCT region_id) AS regions, count(DISTINCT region_id) FILTER (precipitation_mm >= 20) AS rain_regions,
       count(DISTINCT region_id) FILTER (wind_max_kmh > 60) AS wind_regions,
       count(DISTINCT region_id) FILTER (precipitation_mm >= 20 OR wind_max_kmh > 60) / regions AS stressed_share
FROM raw_weather_data, unnest(string_split(commodities_affected, ',')) AS entries(entry)
WHERE observation_date IS NOT NULL AND commodity <> ''
GROUP BY commodity, week_start
