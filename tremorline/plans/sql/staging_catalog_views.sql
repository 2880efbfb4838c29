WITH loaded_conflicts AS (
    FROM raw_conflict_events WHERE pipeline_date NOT IN (DATE '2025-06-30', DATE '2025-07-01')
    UNION ALL FROM (${feed_conflicts})
    WHERE pipeline_date IN (DATE '2025-06-30', DATE '2025-07-01')
),
loaded_prices AS (
    FROM raw_commodity_prices
    UNION ALL SELECT * EXCLUDE (response_id) FROM (${decoded_prices})
    WHERE pipeline_date = DATE '2025-07-01'
),
loaded_disasters AS (
    FROM raw_disaster_events
    UNION ALL FROM (${decoded_disasters})
    WHERE pipeline_date = DATE '2025-07-01'
),
loaded_weather AS (
    FROM raw_weather_data
    UNION ALL SELECT * EXCLUDE (response_id, position) FROM (${decoded_weather})
    WHERE position = 0 AND pipeline_date = DATE '2025-07-01'
),
loaded_energy AS (
    FROM raw_energy_data
    UNION ALL SELECT * EXCLUDE (response_id, api_version) FROM (${decoded_energy})
    WHERE pipeline_date = DATE '2025-07-01'
)
SELECT 'staging.' || view_name AS view_name, earlier.view_rows AS rows_before, later.view_rows AS rows_after,
       earlier.latest_run AS latest_before, later.latest_run AS latest_after
FROM (${staging_build}) earlier
JOIN (${loaded_tables}, raw_country_reference AS (${country_reference_load}) FROM (${staging_build})) later
    USING (view_name)
