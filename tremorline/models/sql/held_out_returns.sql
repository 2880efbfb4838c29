-- The commodity returns that price_move_forecast predicts.
SELECT series_id, price_date, price_return AS actual_return
FROM (${daily_prices})
WHERE price_date >= DATE '2025-06-01' AND price_return IS NOT NULL
  AND series_id IN (SELECT series_id FROM raw_commodity_prices WHERE source = 'FRED')
