-- The successful responses with a well-formed JSON body.
SELECT *
FROM (SELECT *, try_cast(payload AS JSON) AS body FROM api_responses WHERE status = 200)
WHERE body IS NOT NULL
