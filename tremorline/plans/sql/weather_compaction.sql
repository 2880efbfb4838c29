SELECT region_id, observation_date, temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, wind_max_kmh, ingested_at,
       count(*) OVER (PARTITION BY region_id, observation_date) AS versions
FROM raw_weather_data
WHERE observation_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region_id, observation_date
    ORDER BY ingested_at DESC, temp_max_c DESC NULLS LAST, temp_min_c DESC NULLS LAST, temp_mean_c DESC NULLS LAST,
             precipitation_mm DESC NULLS LAST, wind_max_kmh DESC NULLS LAST) = 1
