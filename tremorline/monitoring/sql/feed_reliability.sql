WITH requests AS (
    SELECT source, ds, list(coalesce(status = 200, false) ORDER BY fetched_at, response_id) AS tries,
           coalesce(list(api_version) FILTER (status = 200), []) AS working_versions
    FROM api_responses
    GROUP BY source, request_key, ds
)
SELECT source, ds, sum(len(tries))::BIGINT AS responses, count(*) AS requests,
       count(*) FILTER (tries[1]) AS first_try_ok,
       count(*) FILTER (NOT tries[1] AND list_contains(tries, true)) AS recovered,
       count(*) FILTER (NOT list_contains(tries, true)) AS failed,
       count(*) FILTER (list_contains(working_versions, 'v1') AND NOT list_contains(working_versions, 'v2'))
           AS fell_back
FROM requests
GROUP BY source, ds
