-- The true figures that approx_country_reach estimates.
SELECT country_code, count(*) AS row_count, count(DISTINCT sourceurl) AS articles,
       count(DISTINCT actor1name) AS actors, count(DISTINCT actiongeo_fullname) AS places
FROM (
    SELECT *, unnest([coalesce(nullif(${clean_code:actiongeo_countrycode}, ''), 'Unknown'), 'World']) AS country_code
    FROM world_events)
GROUP BY country_code
