-- The staging view over the given table of raw conflict rows.
SELECT global_event_id::VARCHAR AS event_id, event_date, event_code, event_root_code, event_type,
       ${clean_code:actor1_country} AS actor1_country, ${title_case:actor1_name} AS actor1_name,
       ${clean_code:actor2_country} AS actor2_country, ${title_case:actor2_name} AS actor2_name,
       goldstein_scale, abs(goldstein_scale) AS severity_abs,
       CASE WHEN goldstein_scale <= -8 THEN 'EXTREME' WHEN goldstein_scale <= -5 THEN 'HIGH'
            WHEN goldstein_scale <= -2 THEN 'MODERATE' ELSE 'LOW' END AS severity_level,
       num_mentions, num_sources, num_articles, avg_tone, action_lat AS latitude, action_lon AS longitude,
       ${clean_code:action_country} AS country_code, action_location_name AS location_name,
       source_url, ingested_at, pipeline_date
FROM $1
WHERE event_date IS NOT NULL AND event_type IS NOT NULL
