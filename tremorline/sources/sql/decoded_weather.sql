-- Every dated reading in the landed responses as a raw row, with its response_id and list position.
SELECT m.*, ${iso_date:(body -> '$.daily.time' ->> position)} AS observation_date,
       ${decimal_number:(body -> '$.daily.temperature_2m_max' ->> position)} AS temp_max_c,
       ${decimal_number:(body -> '$.daily.temperature_2m_min' ->> position)} AS temp_min_c,
       ${decimal_number:(body -> '$.daily.temperature_2m_mean' ->> position)} AS temp_mean_c,
       ${decimal_number:(body -> '$.daily.precipitation_sum' ->> position)} AS precipitation_mm,
       ${decimal_number:(body -> '$.daily.windspeed_10m_max' ->> position)} AS wind_max_kmh,
       fetched_at AS ingested_at, ds AS pipeline_date, response_id, position
FROM (${json_responses}) r
JOIN monitored_regions m ON m.region_id = r.request_key,
unnest(range(json_array_length(body, '$.daily.time')::BIGINT)) AS days(position)
WHERE source = 'OPEN_METEO' AND observation_date IS NOT NULL
