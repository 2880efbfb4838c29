WITH prices AS (SELECT *, date_trunc('month', price_date)::DATE AS month_start FROM (${daily_prices})),
falls AS (
    SELECT series_id, month_start, max(1 - later.price_value / earlier.price_value) AS max_drawdown
    FROM prices earlier
    JOIN prices later USING (series_id, month_start)
    WHERE earlier.price_date <= later.price_date AND earlier.price_value > 0 AND later.price_value > 0
    GROUP BY ALL
)
SELECT series_id, month_start, count(*) AS observations, arg_min(price_value, price_date) AS open_price,
       max(price_value) AS high_price, min(price_value) AS low_price, arg_max(price_value, price_date) AS close_price,
       avg(price_value) AS avg_price, max_drawdown
FROM prices
LEFT JOIN falls USING (series_id, month_start)
GROUP BY ALL
