SELECT * FROM raw_commodity_prices
UNION ALL
SELECT * EXCLUDE (response_id) FROM (${decoded_prices})
