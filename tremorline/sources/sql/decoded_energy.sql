-- The raw energy rows that the landed responses give, each with its response_id and api_version.
WITH responses AS (SELECT * FROM (${json_responses}) WHERE source = 'EIA'),
entries AS (
    SELECT entry ->> 'period' AS period, entry ->> 'value' AS figure, r.*
    FROM responses r, unnest(json_extract(body, '$.response.data[*]')) AS figures(entry)
    WHERE api_version = 'v2'
    UNION ALL
    SELECT entry ->> 0, entry ->> 1, r.*
    FROM responses r, unnest(json_extract(body, '$.series[0].data[*]')) AS pairs(entry)
    WHERE api_version = 'v1' AND NOT EXISTS (
        FROM api_responses newer
        WHERE newer.source = 'EIA' AND newer.api_version = 'v2' AND newer.status = 200
          AND newer.request_key = r.request_key AND newer.ds = r.ds)
)
SELECT series_id, series_name, frequency, coalesce(period, '') AS period, ${decimal_number:figure} AS value,
       fetched_at AS ingested_at, ds AS pipeline_date, response_id, api_version
FROM entries e
JOIN tracked_series s ON s.source = e.source AND s.series_id = e.request_key
WHERE value IS NOT NULL
