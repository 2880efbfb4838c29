WITH loaded(table_name, feed, pipeline_date, subject, ingested_at) AS (
    SELECT 'raw_conflict_events', 'ALL', pipeline_date, global_event_id::VARCHAR, ingested_at FROM raw_conflict_events
    UNION ALL SELECT 'raw_commodity_prices', source, pipeline_date, series_id, ingested_at FROM raw_commodity_prices
    UNION ALL SELECT 'raw_disaster_events', source, pipeline_date, event_id, ingested_at FROM raw_disaster_events
    UNION ALL SELECT 'raw_weather_data', 'ALL', pipeline_date, region_id, ingested_at FROM raw_weather_data
    UNION ALL SELECT 'raw_energy_data', 'ALL', pipeline_date, series_id, ingested_at FROM raw_energy_data
    UNION ALL SELECT 'raw_country_reference', 'ALL', pipeline_date, country_code, ingested_at FROM raw_country_reference
)
SELECT table_name, feed, pipeline_date, count(*) AS row_count, count(DISTINCT subject) AS distinct_keys,
       max(ingested_at) AS last_ingested_at
FROM loaded
GROUP BY ALL
