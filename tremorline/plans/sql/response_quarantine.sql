WITH well_formed AS (
    SELECT response_id FROM (${json_responses}) WHERE source <> 'GDACS'
    UNION ALL
    SELECT response_id FROM (${alert_feeds})
)
SELECT response_id, source, request_key, ds, status,
       CASE WHEN status IS NULL THEN 'timeout'
            WHEN status <> 200 THEN 'http_error'
            WHEN coalesce(${trimmed:payload}, '') = '' THEN 'empty_body'
            WHEN response_id NOT IN (FROM well_formed) THEN 'malformed'
            WHEN source IN ('FRED', 'EIA', 'OPEN_METEO') AND (source, request_key) NOT IN (${configured_keys})
            THEN 'unknown_key' END AS reason,
       payload
FROM api_responses
WHERE reason IS NOT NULL
