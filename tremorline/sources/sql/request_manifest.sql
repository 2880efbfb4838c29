WITH days AS (SELECT DATE '2025-06-28' + n::INT AS ds FROM range(21) AS offsets(n))
SELECT source, request_key, ds,
       if(source = 'EIA', strftime(ds, '%Y%m%d'), ds::VARCHAR) AS range_start,
       if(source = 'EIA', NULL, ds::VARCHAR) AS range_end
FROM (${configured_keys}), days
UNION ALL
SELECT 'WORLD_BANK', unnest(['NY.GDP.MKTP.CD', 'NE.TRD.GNFS.ZS', 'NE.IMP.GNFS.ZS']), ds, '2022', '2023'
FROM days
WHERE dayname(ds) = 'Sunday'
