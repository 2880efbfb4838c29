-- An eight-digit number yyyymmdd as a date.
CASE WHEN $1 BETWEEN 10000000 AND 99999999 THEN try_strptime($1::VARCHAR, '%Y%m%d')::DATE END
