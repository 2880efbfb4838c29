-- Each dated, typed event of the given conflict table once.
SELECT DISTINCT *, nullif(${clean_code:action_country}, '') AS country_code, action_location_name AS location_name
FROM $1
WHERE event_date IS NOT NULL AND event_type IS NOT NULL
