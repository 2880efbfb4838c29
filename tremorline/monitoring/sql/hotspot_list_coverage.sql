WITH hotspots AS (SELECT country_code AS code FROM tracked_countries WHERE is_hotspot),
conflicts AS (
    SELECT DISTINCT globaleventid, goldsteinscale,
           coalesce(nullif(${clean_code:actiongeo_countrycode}, ''), 'Unknown') AS country_code,
           EXISTS (FROM hotspots WHERE code IN (actor1countrycode, actor2countrycode, actiongeo_countrycode)) AS as_sent,
           EXISTS (FROM hotspots WHERE code IN (${clean_code:actor1countrycode}, ${clean_code:actor2countrycode},
                                                ${clean_code:actiongeo_countrycode})) AS tidied
    FROM world_events
    WHERE eventrootcode IN ('14', '17', '18', '19', '20') AND ${date_from_number:sqldate} IS NOT NULL
)
SELECT country_code,
       CASE WHEN is_hotspot THEN 'hotspot' WHEN NOT is_hotspot THEN 'tracked' ELSE 'unlisted' END AS list_status,
       count(globaleventid) AS events, count(*) FILTER (as_sent) AS selected,
       count(*) FILTER (tidied AND NOT as_sent) AS lost_to_format,
       count(*) FILTER (NOT tidied AND NOT as_sent) AS unwatched,
       count(*) FILTER (NOT as_sent AND goldsteinscale <= -8) AS missed_extreme
FROM conflicts
FULL JOIN tracked_countries USING (country_code)
GROUP BY ALL
