WITH latest AS (
    SELECT DISTINCT ON (country_code, request_key) * FROM (${decoded_indicators})
    WHERE year IN ('2022', '2023')
    ORDER BY year DESC, fetched_at DESC, response_id DESC, position DESC
)
SELECT country_code,
       max(value) FILTER (request_key = 'NY.GDP.MKTP.CD') AS gdp_usd,
       max(value) FILTER (request_key = 'NE.TRD.GNFS.ZS') AS trade_pct_of_gdp,
       max(value) FILTER (request_key = 'NE.IMP.GNFS.ZS') AS imports_pct_of_gdp,
       max(year::INT) FILTER (request_key = 'NY.GDP.MKTP.CD') AS gdp_year,
       max(year::INT) FILTER (request_key = 'NE.TRD.GNFS.ZS') AS trade_year,
       max(year::INT) FILTER (request_key = 'NE.IMP.GNFS.ZS') AS imports_year
FROM latest
GROUP BY country_code
