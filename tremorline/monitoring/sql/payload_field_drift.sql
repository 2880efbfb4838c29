WITH objects AS (SELECT * FROM (${json_responses}) WHERE json_type(body) = 'OBJECT'),
outer_keys AS (SELECT response_id, source, ds, body, unnest(json_keys(body)) AS outer_key FROM objects),
paths AS (
    SELECT response_id, source, ds, outer_key AS field_path FROM outer_keys
    UNION
    SELECT response_id, source, ds, outer_key || '.' || unnest(json_keys(body -> outer_key)) FROM outer_keys
)
SELECT source, field_path, count(*) AS responses, min(ds) AS first_ds, max(ds) AS last_ds,
       count(*) / (SELECT count(*) FROM objects WHERE objects.source = paths.source) AS share
FROM paths
GROUP BY source, field_path
