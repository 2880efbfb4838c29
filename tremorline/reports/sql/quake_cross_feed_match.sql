WITH timed AS (
    SELECT *, CASE
        WHEN source = 'GDACS' AND ${clean_code:event_type} = 'EQ' AND regexp_full_match(
            pub_date, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z][a-z] \d{4} \d\d:\d\d:\d\d GMT')
        THEN try_strptime(pub_date[6:], '%d %b %Y %H:%M:%S GMT')
        WHEN source = 'USGS' AND regexp_full_match(pub_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(pub_date AS TIMESTAMP) END AS moment
    FROM (${located_disasters})
),
reports AS (
    SELECT DISTINCT ON (source, event_id) source, event_id, epoch_us(moment) AS micros, latitude, longitude
    FROM timed
    WHERE moment IS NOT NULL
    ORDER BY moment, latitude, longitude
),
matches AS (
    SELECT DISTINCT ON (a.event_id) a.event_id AS alert_id, b.event_id AS quake_id,
           make_timestamptz(b.micros) AS quake_at, ${great_circle_km} AS distance_km
    FROM reports a
    JOIN reports b ON b.micros BETWEEN a.micros - 3600000000 AND a.micros + 3600000000
    WHERE a.source = 'GDACS' AND b.source = 'USGS' AND distance_km <= 100
    ORDER BY abs(a.micros - b.micros), b.event_id
)
SELECT *
FROM (SELECT event_id AS alert_id, make_timestamptz(micros) AS alert_at FROM reports WHERE source = 'GDACS')
LEFT JOIN matches USING (alert_id)
