WITH productive AS (
    SELECT response_id FROM (${decoded_prices})
    UNION SELECT response_id FROM (${decoded_energy})
    UNION SELECT response_id FROM (${decoded_weather}) WHERE position = 0
)
SELECT source, request_key, ds,
       CASE WHEN count(r.response_id) = 0 THEN 'not_requested'
            WHEN count(*) FILTER (status = 200) = 0 THEN 'failed'
            ELSE 'no_data' END AS reason,
       count(r.response_id) AS responses
FROM (${request_manifest})
LEFT JOIN api_responses r USING (source, request_key, ds)
LEFT JOIN productive ON productive.response_id = r.response_id
WHERE source <> 'WORLD_BANK'
GROUP BY source, request_key, ds
HAVING count(productive.response_id) = 0
