-- Everything on the watch lists.
SELECT source, series_id AS request_key FROM tracked_series
UNION ALL
SELECT 'OPEN_METEO', region_id FROM monitored_regions
