SELECT * FROM raw_disaster_events
UNION ALL
SELECT * FROM (${decoded_disasters})
