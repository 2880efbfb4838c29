SELECT * FROM (${country_snapshots}) WHERE pipeline_date = DATE '2025-07-06'
