WITH events AS (SELECT DISTINCT *, eventrootcode IN ('14', '17', '18', '19', '20') AS is_conflict FROM world_events)
SELECT country_code, make_timestamptz((epoch_us(dateadded) // 3600000000 - hours_back) * 3600000000) AS window_start,
       count(*) AS events, count(*) FILTER (is_conflict) AS conflict_events,
       coalesce(sum(nummentions) FILTER (is_conflict), 0)::BIGINT AS conflict_mentions
FROM events
JOIN tracked_countries ON is_hotspot AND country_code = ${clean_code:actiongeo_countrycode},
range(6) AS starts(hours_back)
GROUP BY country_code, window_start
