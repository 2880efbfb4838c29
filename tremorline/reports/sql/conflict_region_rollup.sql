WITH events AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, coalesce(region, 'Unknown') AS region,
           coalesce(subregion, 'Unknown') AS subregion, coalesce(e.country_code, 'Unknown') AS country_code,
           goldstein_scale, num_mentions, location_name
    FROM (${conflict_events}) e
    LEFT JOIN raw_country_reference c ON c.country_code = coalesce(e.country_code, 'Unknown')
)
SELECT month_start, level, if(depth >= 1, region, 'ALL') AS region, if(depth >= 2, subregion, 'ALL') AS subregion,
       if(depth >= 3, country_code, 'ALL') AS country_code, count(*) AS events,
       count(*) FILTER (goldstein_scale <= -8) AS extreme_events, coalesce(sum(num_mentions), 0)::BIGINT AS mentions,
       count(DISTINCT location_name) AS locations
FROM events, (VALUES (0, 'world'), (1, 'region'), (2, 'subregion'), (3, 'country')) AS levels(depth, level)
GROUP BY 1, 2, 3, 4, 5
