WITH days AS (
    SELECT DISTINCT ON (region_id, observation_date) region_id, observation_date, precipitation_mm
    FROM raw_weather_data
    WHERE observation_date IS NOT NULL AND precipitation_mm IS NOT NULL
    ORDER BY ingested_at DESC, precipitation_mm DESC
),
dry AS (
    SELECT *, observation_date - row_number() OVER (PARTITION BY region_id ORDER BY observation_date)::INT AS spell
    FROM days
    WHERE precipitation_mm = 0
)
SELECT region_id, min(observation_date) AS start_date, max(observation_date) AS end_date, count(*)::INT AS dry_days,
       max(observation_date) = (SELECT max(observation_date) FROM days WHERE days.region_id = dry.region_id) AS is_open
FROM dry
GROUP BY region_id, spell
HAVING count(*) >= 5
