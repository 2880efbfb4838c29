WITH readings AS (
    SELECT DISTINCT ON (region_id, observation_date) region_id, observation_date, temp_max_c
    FROM raw_weather_data
    WHERE observation_date IS NOT NULL AND temp_max_c IS NOT NULL
    ORDER BY ingested_at DESC, temp_max_c DESC
)
SELECT r.*, count(b.temp_max_c) AS baseline_days,
       CASE WHEN baseline_days >= 20 THEN avg(b.temp_max_c) END AS baseline_mean,
       CASE WHEN count(DISTINCT b.temp_max_c) > 1 THEN (r.temp_max_c - baseline_mean) / stddev_samp(b.temp_max_c) END
           AS z_score
FROM readings r
LEFT JOIN readings b
    ON b.region_id = r.region_id AND b.observation_date BETWEEN r.observation_date - 30 AND r.observation_date - 1
GROUP BY 1, 2, 3
