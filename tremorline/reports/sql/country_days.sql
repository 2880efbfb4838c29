-- The country-day figures of the given conflict table.
SELECT country_code, event_date, count(*) AS events, count(*) FILTER (event_type = 'PROTEST') AS protests,
       count(*) FILTER (event_type IN ('ASSAULT', 'FIGHT', 'MASS_VIOLENCE')) AS violent_events,
       count(*) FILTER (goldstein_scale <= -8) AS extreme_events, coalesce(sum(num_mentions), 0)::BIGINT AS mentions,
       avg(goldstein_scale) AS avg_goldstein,
       sum(avg_tone * num_mentions) FILTER (num_mentions > 0)
           / sum(num_mentions) FILTER (num_mentions > 0 AND avg_tone IS NOT NULL) AS weighted_tone
FROM (${unique_conflicts:$1})
WHERE country_code IS NOT NULL
GROUP BY country_code, event_date
