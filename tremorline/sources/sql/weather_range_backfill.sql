SELECT region_id, observation_date, temp_max_c, temp_min_c, temp_mean_c, precipitation_mm, wind_max_kmh, response_id
FROM (${decoded_weather})
QUALIFY row_number() OVER (
    PARTITION BY region_id, observation_date ORDER BY ingested_at DESC, response_id DESC, position DESC) = 1
