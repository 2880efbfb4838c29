-- One price per series and day, with its return since the series' previous price.
SELECT *, CASE WHEN price_value > 0 AND lag(price_value) OVER series > 0
               THEN price_value / lag(price_value) OVER series - 1 END AS price_return
FROM (
    SELECT DISTINCT ON (series_id, price_date) series_id, price_date, price_value
    FROM raw_commodity_prices
    WHERE price_date IS NOT NULL AND price_value IS NOT NULL
    ORDER BY ingested_at DESC, price_value DESC)
WINDOW series AS (PARTITION BY series_id ORDER BY price_date)
