SELECT country_code, date_trunc('week', event_date)::DATE AS week_start,
       row_number() OVER (
           PARTITION BY country_code, week_start ORDER BY num_mentions DESC NULLS LAST, global_event_id)::INT AS place,
       global_event_id, event_date, event_type, num_mentions, location_name, source_url
FROM (${conflict_events})
WHERE country_code IS NOT NULL
QUALIFY place <= 10
