WITH prices AS (
    SELECT DISTINCT ON (series_id, price_date) series_id, price_date, price_value
    FROM raw_commodity_prices
    WHERE source = 'FRED' AND price_date IS NOT NULL AND price_value IS NOT NULL
    ORDER BY ingested_at DESC, price_value DESC
),
moves AS (
    SELECT series_id, price_date, price_value / price_before - 1 AS price_return, price_before
    FROM (SELECT *, lag(price_value) OVER (PARTITION BY series_id ORDER BY price_date) AS price_before FROM prices)
    WHERE price_value > 0 AND price_before > 0
    QUALIFY abs(price_return) / nullif(sqrt(avg(pow(price_return, 2)) OVER (PARTITION BY series_id)), 0) >= 2
),
later AS (
    SELECT m.*, p.price_date AS day, p.price_value,
           min(p.price_date) FILTER (if(price_return > 0, price_value <= price_before, price_value >= price_before))
               OVER (PARTITION BY m.series_id, m.price_date) AS recovery_date
    FROM moves m
    JOIN prices p ON p.series_id = m.series_id AND p.price_date >= m.price_date AND p.price_value > 0
)
SELECT DISTINCT ON (series_id, price_date) series_id, price_date, price_return, price_before, recovery_date,
       (recovery_date - price_date)::INTEGER AS days_to_recover, price_value AS extreme_price, day AS extreme_date
FROM later
WHERE day <= coalesce(recovery_date, day)
ORDER BY sign(price_return) * price_value DESC, day
