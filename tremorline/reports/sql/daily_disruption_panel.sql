WITH conflicts AS (
    SELECT pipeline_date, count(DISTINCT event_id) AS conflict_events,
           count(DISTINCT event_id) FILTER (severity_level = 'EXTREME') AS extreme_events
    FROM (${stg_conflict_events})
    GROUP BY ALL
),
disasters AS (
    SELECT pipeline_date, count(DISTINCT (source, event_id)) AS open_disasters,
           count(DISTINCT (source, event_id)) FILTER (alert_severity_score = 3) AS red_alerts
    FROM (${stg_disaster_events})
    GROUP BY ALL
),
weather AS (
    SELECT pipeline_date, count(DISTINCT region_id) FILTER (wind_severity IN ('HIGH', 'EXTREME')) AS windy_regions
    FROM (${stg_weather_data})
    GROUP BY ALL
),
energy AS (SELECT pipeline_date, count(DISTINCT series_id) AS energy_series FROM (${stg_energy_data}) GROUP BY ALL),
prices AS (
    SELECT pipeline_date, avg(price_value) FILTER (price_category = 'OIL') AS avg_oil_price
    FROM (
        SELECT DISTINCT ON (pipeline_date, series_id, price_category) * FROM (${stg_commodity_prices})
        ORDER BY ingested_at DESC, price_value DESC)
    GROUP BY ALL
),
figures AS (
    FROM conflicts
    FULL JOIN disasters USING (pipeline_date)
    FULL JOIN weather USING (pipeline_date)
    FULL JOIN energy USING (pipeline_date)
    FULL JOIN prices USING (pipeline_date)
),
calendar AS (
    SELECT unnest(generate_series(min(pipeline_date), max(pipeline_date), INTERVAL 1 DAY))::DATE AS pipeline_date
    FROM figures
)
SELECT pipeline_date, coalesce(conflict_events, 0) AS conflict_events, coalesce(extreme_events, 0) AS extreme_events,
       coalesce(open_disasters, 0) AS open_disasters, coalesce(red_alerts, 0) AS red_alerts,
       coalesce(windy_regions, 0) AS windy_regions, coalesce(energy_series, 0) AS energy_series, avg_oil_price
FROM calendar
LEFT JOIN figures USING (pipeline_date)
