-- Text that is exactly a date as yyyy-MM-dd or yyyyMMdd.
CASE WHEN regexp_full_match($1, '\d{8}') THEN try_strptime($1, '%Y%m%d')::DATE ELSE ${iso_date:$1} END
