-- The score of an alert level in any spelling.
CASE ${clean_code:$1} WHEN 'RED' THEN 3 WHEN 'ORANGE' THEN 2 WHEN 'GREEN' THEN 1 ELSE 0 END
