WITH disasters AS (
    SELECT country_code, d.pipeline_date, max(alert_severity_score) AS score,
           event_id NOT IN ('UNKNOWN', 'USGS_UNKNOWN') AS identified
    FROM (${stg_disaster_events}) d
    JOIN raw_country_reference c ON country_name <> 'Unknown' AND list_contains(
        list_transform([country] || string_split(country, ','), lambda part: ${clean_code:part}),
        ${clean_code:country_name})
    GROUP BY country_code, d.pipeline_date, source, event_id,
             if(event_id IN ('UNKNOWN', 'USGS_UNKNOWN'), (event_name, pub_date, d.latitude, d.longitude), NULL)
)
SELECT country_code, pipeline_date, count(*) FILTER (identified) AS open_disasters,
       count(*) FILTER (identified AND score = 3) AS red_alerts,
       count(*) FILTER (NOT identified) AS unidentified_alerts,
       sum(greatest(score, 1))::BIGINT AS alert_points
FROM disasters
GROUP BY ALL
