SELECT * FROM raw_energy_data
UNION ALL
SELECT * EXCLUDE (response_id, api_version) FROM (${decoded_energy})
