-- The raw price rows that the landed responses give, each with its response_id.
WITH responses AS (${json_responses}),
entries AS (
    SELECT ${iso_date:(entry ->> 'date')} AS price_date, series_id, series_name, entry ->> 'value' AS value, r.*
    FROM responses r
    JOIN tracked_series s ON s.source = r.source AND s.series_id = r.request_key,
    unnest(json_extract(body, '$.observations[*]')) AS observations(entry)
    WHERE r.source = 'FRED'
    UNION ALL
    SELECT ds, 'FX_USD_' || currency, 'usd_to_' || lower(currency), body -> 'rates' ->> currency, r.*
    FROM responses r, unnest(json_keys(body, '$.rates')) AS rates(currency)
    WHERE r.source = 'FRANKFURTER'
)
SELECT price_date, series_id, series_name, ${decimal_number:value} AS price_value, source,
       fetched_at AS ingested_at, ds AS pipeline_date, response_id
FROM entries
WHERE price_date IS NOT NULL AND price_value IS NOT NULL
