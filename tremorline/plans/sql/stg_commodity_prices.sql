SELECT price_date, series_id, series_name, price_value, source AS data_source,
       CASE WHEN regexp_matches(series_name, 'crude|oil') THEN 'OIL'
            WHEN contains(series_name, 'gas') THEN 'GAS'
            WHEN regexp_matches(series_name, '(?s)usd.to') THEN 'CURRENCY'
            ELSE 'OTHER' END AS price_category,
       if(source = 'FRANKFURTER', 'CURRENCY', 'COMMODITY') AS price_type, ingested_at, pipeline_date
FROM raw_commodity_prices
WHERE price_date IS NOT NULL AND price_value IS NOT NULL
