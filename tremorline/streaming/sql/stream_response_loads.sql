SELECT table_name, source, ds, count(*) AS row_count
FROM (
    SELECT table_name, source, pipeline_date AS ds FROM (${new_raw_rows})
    UNION ALL
    SELECT 'quarantine', source, ds FROM (${response_quarantine}))
WHERE source IN ('FRED', 'FRANKFURTER', 'GDACS', 'USGS', 'OPEN_METEO')
GROUP BY ALL
