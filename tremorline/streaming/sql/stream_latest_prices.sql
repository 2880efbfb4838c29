SELECT DISTINCT ON (series_id) series_id, series_name, source, price_date, price_value, ingested_at, response_id
FROM (${decoded_prices})
ORDER BY price_date DESC, ingested_at DESC, response_id DESC, price_value DESC
