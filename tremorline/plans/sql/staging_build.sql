SELECT 'stg_conflict_events' AS view_name, (SELECT count(*) FROM raw_conflict_events) AS source_rows,
       count(*) AS view_rows, max(pipeline_date) AS latest_run
FROM (${stg_conflict_events})
UNION ALL
SELECT 'stg_commodity_prices', (SELECT count(*) FROM raw_commodity_prices), count(*), max(pipeline_date)
FROM (${stg_commodity_prices})
UNION ALL
SELECT 'stg_disaster_events', (SELECT count(*) FROM raw_disaster_events), count(*), max(pipeline_date)
FROM (${stg_disaster_events})
UNION ALL
SELECT 'stg_weather_data', (SELECT count(*) FROM raw_weather_data), count(*), max(pipeline_date)
FROM (${stg_weather_data})
UNION ALL
SELECT 'stg_energy_data', (SELECT count(*) FROM raw_energy_data), count(*), max(pipeline_date)
FROM (${stg_energy_data})
UNION ALL
SELECT 'stg_country_reference', (SELECT count(*) FROM raw_country_reference), count(*), max(pipeline_date)
FROM (${stg_country_reference})
