WITH prices AS (
    SELECT DISTINCT ON (source, series_id, price_date) * FROM raw_commodity_prices
    WHERE price_date IS NOT NULL AND price_value IS NOT NULL
    ORDER BY ingested_at DESC, price_value DESC
),
wanted AS (
    SELECT series_id, price_date,
           unnest(['EUR', 'GBP', 'JPY', 'CNY', 'RUB', 'SAR', 'TRY', 'EGP', 'INR', 'BRL']) AS currency,
           price_value AS usd_price
    FROM prices
    WHERE source = 'FRED'
)
SELECT w.*, r.price_date AS rate_date, r.price_value AS rate, usd_price * r.price_value AS local_price
FROM wanted w
ASOF LEFT JOIN (FROM prices WHERE source = 'FRANKFURTER') r
    ON r.series_id = 'FX_USD_' || currency AND w.price_date >= r.price_date
