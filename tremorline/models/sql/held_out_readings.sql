-- The readings whose mean temperature weather_gap_imputation estimates.
SELECT *
FROM (
    SELECT DISTINCT ON (region_id, observation_date) region_id, observation_date, temp_max_c, temp_min_c, temp_mean_c
    FROM (${stg_weather_data})
    WHERE temp_range_c IS NOT NULL
    ORDER BY ingested_at DESC, temp_max_c DESC, temp_min_c DESC, temp_mean_c DESC NULLS LAST)
WHERE observation_date >= DATE '2025-06-01' OR temp_mean_c IS NULL
