SELECT response_id, (position - 1)::INT AS feature_index, ds,
       'USGS_' || coalesce(entry ->> '$.properties.code', 'UNKNOWN') AS event_id,
       ${decimal_number:(entry ->> '$.properties.mag')} AS magnitude,
       make_timestamptz(try_cast(entry ->> '$.properties.time' AS BIGINT) * 1000) AS occurred_at,
       ${decimal_number:(entry ->> '$.geometry.coordinates[1]')} AS latitude,
       ${decimal_number:(entry ->> '$.geometry.coordinates[0]')} AS longitude
FROM (${json_responses}), unnest(json_extract(body, '$.features[*]')) WITH ORDINALITY AS features(entry, position)
WHERE source = 'USGS' AND magnitude >= 5 AND ${utc_date:occurred_at} = ds
