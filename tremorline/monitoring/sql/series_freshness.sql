WITH observed(source, request_key, day) AS (
    SELECT 'FRED', series_id, price_date FROM raw_commodity_prices WHERE price_value IS NOT NULL
    UNION SELECT 'EIA', series_id, ${period_date:period} FROM raw_energy_data WHERE value IS NOT NULL
    UNION SELECT 'OPEN_METEO', region_id, observation_date FROM raw_weather_data
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY source, request_key ORDER BY day) AS gap
    FROM observed
    WHERE day <= DATE '2025-06-30'
)
SELECT source, request_key, count(day) AS observed_days, max(day) AS last_date,
       (DATE '2025-06-30' - max(day))::INT AS days_behind, max(gap)::INT AS longest_gap
FROM (${configured_keys})
LEFT JOIN gaps USING (source, request_key)
GROUP BY source, request_key
