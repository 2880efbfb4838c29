WITH RECURSIVE quakes AS (
    SELECT DISTINCT ON (event_id) event_id, epoch_us(try_cast(pub_date AS TIMESTAMP)) AS micros,
           ${decimal_number:severity_value} AS magnitude, latitude, longitude
    FROM (${located_disasters})
    WHERE source = 'USGS' AND regexp_full_match(pub_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
      AND micros IS NOT NULL AND magnitude >= 5
    ORDER BY ingested_at DESC, micros DESC, magnitude DESC, latitude DESC, longitude DESC
),
parents AS MATERIALIZED (
    SELECT DISTINCT ON (a.event_id) a.event_id, b.event_id AS parent_id
    FROM quakes a
    JOIN quakes b ON b.micros BETWEEN a.micros - 168 * 3600000000 AND a.micros - 1 AND b.magnitude >= a.magnitude
    WHERE ${great_circle_km} <= 100
    ORDER BY b.magnitude DESC, b.micros, b.event_id
),
members AS (
    SELECT event_id, event_id AS main_id FROM quakes ANTI JOIN parents USING (event_id)
    UNION ALL
    SELECT parents.event_id, main_id FROM members JOIN parents ON parent_id = members.event_id
)
SELECT event_id, make_timestamptz(micros) AS occurred_at, magnitude, parent_id, main_id,
       count(*) OVER (PARTITION BY main_id) AS sequence_size
FROM quakes
JOIN members USING (event_id)
LEFT JOIN parents USING (event_id)
