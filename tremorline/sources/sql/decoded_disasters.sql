-- The raw disaster rows that the landed responses give.
WITH items AS (
    SELECT *, regexp_replace(whole, '(?s)<geo:Point>.*?</geo:Point>', '', 'g') AS item
    FROM (${alert_feeds}), unnest(regexp_extract_all(payload, '(?s)<item>(.*?)</item>', 1)) AS found(whole)
),
alerts AS (SELECT *, ${child_text:geo:lat} AS north, ${child_text:geo:long} AS east FROM items),
quakes AS (
    SELECT *, entry -> 'properties' AS quake, epoch_ms(nullif(try_cast(quake ->> 'time' AS BIGINT), 0)) AS moment
    FROM (${json_responses}), unnest(json_extract(body, '$.features[*]')) AS features(entry)
    WHERE source = 'USGS'
)
SELECT coalesce(${child_text:gdacs:eventid}, 'UNKNOWN') AS event_id,
       coalesce(${child_text:gdacs:eventtype}, 'UNKNOWN') AS event_type,
       coalesce(${child_text:gdacs:alertlevel}, 'GREEN') AS alert_level,
       ${child_text:gdacs:severity} AS severity_value, coalesce(${child_text:title}, 'Unknown Event') AS event_name,
       ${child_text:description} AS description, ${child_text:pubDate} AS pub_date,
       ${decimal_number:north} AS latitude, ${decimal_number:east} AS longitude,
       coalesce(${child_text:gdacs:country}, 'UNKNOWN') AS country,
       source, fetched_at AS ingested_at, ds AS pipeline_date
FROM alerts
UNION ALL
SELECT 'USGS_' || coalesce(quake ->> 'code', 'UNKNOWN'), 'EARTHQUAKE',
       coalesce(nullif(upper(quake ->> 'alert'), ''), 'GREEN'), coalesce(quake ->> 'mag', '0'),
       coalesce(quake ->> 'title', 'Unknown Earthquake'),
       'Magnitude ' || coalesce(quake ->> 'mag', '?') || ' earthquake',
       replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
       ${decimal_number:(entry ->> '$.geometry.coordinates[1]')},
       ${decimal_number:(entry ->> '$.geometry.coordinates[0]')},
       coalesce(quake ->> 'place', 'UNKNOWN'), source, fetched_at, ds
FROM quakes
