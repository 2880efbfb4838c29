-- Table, service and run date of every row that the five daily loads would add.
SELECT 'raw_conflict_events' AS table_name, NULL AS source, pipeline_date FROM (${feed_conflicts})
UNION ALL SELECT 'raw_commodity_prices', source, pipeline_date FROM (${decoded_prices})
UNION ALL SELECT 'raw_disaster_events', source, pipeline_date FROM (${decoded_disasters})
UNION ALL SELECT 'raw_weather_data', 'OPEN_METEO', pipeline_date FROM (${decoded_weather}) WHERE position = 0
UNION ALL SELECT 'raw_energy_data', 'EIA', pipeline_date FROM (${decoded_energy})
