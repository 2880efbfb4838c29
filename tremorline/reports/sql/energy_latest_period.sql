SELECT DISTINCT ON (series_id) series_id, period_date, value, ingested_at, period_date >= DATE '2025-06-01' AS in_range
FROM (${energy_rows})
ORDER BY period_date DESC, ingested_at DESC, value DESC
