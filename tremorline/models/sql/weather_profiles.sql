-- The profiles that weather_region_clusters groups.
SELECT *
FROM (
    SELECT region_id, avg(temp_mean_c) AS avg_temp, avg(temp_range_c) AS avg_range,
           avg(precipitation_mm) AS avg_rain, avg(wind_max_kmh) AS avg_wind
    FROM (${stg_weather_data})
    GROUP BY region_id)
WHERE COLUMNS(*) IS NOT NULL
