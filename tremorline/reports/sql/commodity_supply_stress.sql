WITH ratios AS (
    SELECT 'price' AS measure, series_id, price_date AS day, 1 + price_return AS ratio
    FROM (${daily_prices})
    UNION ALL
    SELECT 'supply', series_id, period_date, metric_value / (metric_value - weekly_change)
    FROM (${energy_weekly_change})
    WHERE metric_value > 0 AND metric_value - weekly_change > 0
),
series_weeks AS (
    SELECT measure, series_id, date_trunc('week', day)::DATE AS week_start, product(ratio) AS ratio
    FROM ratios
    WHERE ratios.ratio > 0
    GROUP BY ALL
),
changes AS (
    SELECT commodity, week_start,
           count(*) FILTER (measure = 'supply') AS supply_series,
           exp(avg(ln(ratio)) FILTER (measure = 'supply')) - 1 AS supply_change,
           count(*) FILTER (measure = 'price') AS price_series,
           exp(avg(ln(ratio)) FILTER (measure = 'price')) - 1 AS price_change
    FROM series_weeks
    JOIN series_commodities USING (series_id)
    WHERE commodity IS NOT NULL
    GROUP BY ALL
)
SELECT commodity, week_start, coalesce(regions, 0) AS regions, stressed_share,
       coalesce(supply_series, 0) AS supply_series, supply_change,
       coalesce(price_series, 0) AS price_series, price_change
FROM (${commodity_weather_stress})
FULL JOIN changes USING (commodity, week_start)
