WITH prices AS (${daily_prices}),
calendar AS (
    SELECT series_id,
           unnest(generate_series(min(price_date), (SELECT max(price_date) FROM prices), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM prices
    GROUP BY series_id
)
SELECT c.series_id, calendar_date, price_value, price_date, (calendar_date - price_date)::INT AS age_days
FROM calendar c
ASOF JOIN prices p ON p.series_id = c.series_id AND calendar_date >= price_date
