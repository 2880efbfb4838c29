WITH verdicts(table_name, checks) AS (
    SELECT 'raw_conflict_events', MAP {
        'dropped': event_date IS NULL OR event_type IS NULL,
        'repeated': row_number() OVER (PARTITION BY global_event_id) > 1,
        'default_grade': goldstein_scale IS NULL,
        'implausible': abs(action_lat) > 90 OR abs(action_lon) > 180}
    FROM raw_conflict_events
    UNION ALL
    SELECT 'raw_commodity_prices', MAP {
        'dropped': price_date IS NULL OR price_value IS NULL,
        'repeated': price_date IS NOT NULL AND row_number() OVER (PARTITION BY series_id, price_date) > 1}
    FROM raw_commodity_prices
    UNION ALL
    SELECT 'raw_disaster_events', MAP {'dropped': event_id IS NULL} FROM raw_disaster_events
    UNION ALL
    SELECT 'raw_weather_data', MAP {
        'dropped': observation_date IS NULL,
        'repeated': observation_date IS NOT NULL AND row_number() OVER (PARTITION BY region_id, observation_date) > 1,
        'default_grade': precipitation_mm IS NULL OR wind_max_kmh IS NULL,
        'implausible': temp_min_c > temp_max_c OR precipitation_mm < 0}
    FROM raw_weather_data
    UNION ALL
    SELECT 'raw_energy_data', MAP {'dropped': value IS NULL} FROM raw_energy_data
    UNION ALL
    SELECT 'raw_country_reference', MAP {'dropped': country_code IS NULL, 'default_grade': trade_pct_of_gdp IS NULL}
    FROM raw_country_reference
),
planned(table_name, check_names) AS (
    VALUES ('raw_conflict_events', ['dropped', 'repeated', 'default_grade', 'implausible']),
           ('raw_commodity_prices', ['dropped', 'repeated']),
           ('raw_disaster_events', ['dropped']),
           ('raw_weather_data', ['dropped', 'repeated', 'default_grade', 'implausible']),
           ('raw_energy_data', ['dropped']),
           ('raw_country_reference', ['dropped', 'default_grade'])
)
SELECT table_name, check_name, count(*) FILTER (checks[check_name]) AS failing_rows, count(checks) AS total_rows
FROM (SELECT table_name, unnest(check_names) AS check_name FROM planned)
LEFT JOIN verdicts USING (table_name)
GROUP BY table_name, check_name
