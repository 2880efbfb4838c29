SELECT * FROM raw_weather_data
UNION ALL
SELECT * EXCLUDE (response_id, position) FROM (${decoded_weather}) WHERE position = 0
