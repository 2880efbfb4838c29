SELECT *, avg(price_value) OVER recent AS moving_avg, stddev_samp(price_return) OVER recent AS volatility
FROM (${daily_prices})
WINDOW recent AS (PARTITION BY series_id ORDER BY price_date ROWS 19 PRECEDING)
