-- The feed's hotspot conflict events of all days as raw rows. Null stands for the time of loading.
-- The listed values are the root codes of conflict with their event types.
WITH hotspots AS (SELECT country_code FROM tracked_countries WHERE is_hotspot)
SELECT globaleventid AS global_event_id, ${date_from_number:sqldate} AS event_date,
       actor1countrycode AS actor1_country, actor1name AS actor1_name,
       actor2countrycode AS actor2_country, actor2name AS actor2_name,
       eventcode AS event_code, eventrootcode AS event_root_code, event_type,
       goldsteinscale AS goldstein_scale, nummentions AS num_mentions, numsources AS num_sources,
       numarticles AS num_articles, avgtone AS avg_tone, actiongeo_lat AS action_lat, actiongeo_long AS action_lon,
       actiongeo_countrycode AS action_country, actiongeo_fullname AS action_location_name, sourceurl AS source_url,
       NULL::TIMESTAMPTZ AS ingested_at, event_date AS pipeline_date
FROM world_events
JOIN (VALUES ('14', 'PROTEST'), ('17', 'COERCE'), ('18', 'ASSAULT'), ('19', 'FIGHT'), ('20', 'MASS_VIOLENCE'))
    AS types(eventrootcode, event_type) USING (eventrootcode)
WHERE event_date IS NOT NULL
  AND EXISTS (FROM hotspots WHERE country_code IN (actor1countrycode, actor2countrycode, actiongeo_countrycode))
