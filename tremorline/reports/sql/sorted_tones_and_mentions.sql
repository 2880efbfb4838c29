-- The values whose quantiles approx_tone_quantiles estimates.
SELECT ${clean_code:actiongeo_countrycode} AS country_code, eventrootcode AS event_root_code, count(*) AS events,
       list(avgtone ORDER BY avgtone) FILTER (avgtone IS NOT NULL) AS tones,
       list(nummentions ORDER BY nummentions) FILTER (nummentions IS NOT NULL) AS mentions
FROM (SELECT DISTINCT * FROM world_events)
WHERE country_code <> '' AND eventrootcode IS NOT NULL
GROUP BY ALL
