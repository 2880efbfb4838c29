-- The days that conflict_count_forecast predicts, with their true counts and the training mean.
SELECT country_code, forecast_date, count(*) FILTER (event_date = forecast_date) AS actual_events,
       count(*) FILTER (event_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-31') / 151 AS baseline
FROM (SELECT *, DATE '2025-06-01' + unnest(range(30))::INT AS forecast_date FROM tracked_countries WHERE is_hotspot)
LEFT JOIN (${conflict_events}) USING (country_code)
GROUP BY ALL
