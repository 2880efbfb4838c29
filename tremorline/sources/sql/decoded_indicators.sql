-- Every indicator figure in the landed responses that has a country and a value.
SELECT entry ->> 'countryiso3code' AS country_code, entry ->> 'date' AS year,
       ${decimal_number:(entry ->> 'value')} AS value, request_key, ds, fetched_at, response_id, position
FROM (${json_responses}), unnest(json_extract(body, '$[1][*]')) WITH ORDINALITY AS figures(entry, position)
WHERE source = 'WORLD_BANK' AND request_key IN ('NY.GDP.MKTP.CD', 'NE.TRD.GNFS.ZS', 'NE.IMP.GNFS.ZS')
  AND country_code <> '' AND value IS NOT NULL
