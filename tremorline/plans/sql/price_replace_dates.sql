WITH kept AS (
    SELECT DISTINCT ON (source, request_key, ds) response_id, source, ds
    FROM api_responses
    WHERE source IN ('FRED', 'FRANKFURTER') AND status = 200
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT * FROM raw_commodity_prices p
WHERE NOT EXISTS (FROM kept WHERE kept.source = p.source AND kept.ds = p.pipeline_date)
UNION ALL
SELECT * EXCLUDE (response_id) FROM (${decoded_prices}) WHERE response_id IN (SELECT response_id FROM kept)
