SELECT series_id, series_name, frequency, period, value AS metric_value,
       CASE WHEN contains(series_name, 'stocks') THEN 'INVENTORY'
            WHEN contains(series_name, 'production') THEN 'PRODUCTION'
            WHEN contains(series_name, 'utilization') THEN 'UTILIZATION'
            WHEN contains(series_name, 'imports') THEN 'IMPORTS' ELSE 'OTHER' END AS metric_category,
       ingested_at, pipeline_date
FROM raw_energy_data
WHERE value IS NOT NULL
