SELECT series_id, price_date, count(DISTINCT price_value) AS versions,
       first(price_value ORDER BY ingested_at, price_value) AS first_price,
       last(price_value ORDER BY ingested_at, price_value) AS final_price,
       CASE WHEN first_price > 0 AND final_price > 0 THEN final_price / first_price - 1 END AS revision,
       max(ingested_at) AS last_ingested_at
FROM raw_commodity_prices
WHERE price_date IS NOT NULL AND price_value IS NOT NULL
GROUP BY series_id, price_date
HAVING versions > 1
