-- The country table that each landed week would give. Null stands for the time of loading.
WITH weeks AS (SELECT DISTINCT ds FROM api_responses WHERE source IN ('REST_COUNTRIES', 'WORLD_BANK')),
records AS (
    SELECT ds, entry ->> 'cca3' AS country_code, entry
    FROM (${json_responses}), unnest(json_extract(body, '$[*]')) WITH ORDINALITY AS countries(entry, position)
    WHERE source = 'REST_COUNTRIES'
    QUALIFY row_number() OVER (
        PARTITION BY ds, country_code ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
),
figures AS (
    SELECT ds, country_code, map(list(request_key), list(value)) AS indicators
    FROM (
        SELECT DISTINCT ON (ds, country_code, request_key) * FROM (${decoded_indicators})
        ORDER BY fetched_at DESC, response_id DESC, position DESC)
    GROUP BY ALL
)
SELECT country_code, coalesce(entry ->> '$.name.common', 'Unknown') AS country_name,
       coalesce(try_cast(entry ->> 'population' AS BIGINT), 0) AS population,
       coalesce(entry ->> 'region', 'Unknown') AS region, coalesce(entry ->> 'subregion', 'Unknown') AS subregion,
       coalesce(array_to_string(entry ->> '$.borders[*]', ','), '') AS borders,
       ${decimal_number:(entry ->> '$.latlng[0]')} AS latitude,
       ${decimal_number:(entry ->> '$.latlng[1]')} AS longitude,
       indicators['NY.GDP.MKTP.CD'] AS gdp_usd, indicators['NE.TRD.GNFS.ZS'] AS trade_pct_of_gdp,
       indicators['NE.IMP.GNFS.ZS'] AS imports_pct_of_gdp, NULL::TIMESTAMPTZ AS ingested_at, ds AS pipeline_date
FROM (FROM tracked_countries, weeks)
LEFT JOIN records USING (ds, country_code)
LEFT JOIN figures USING (ds, country_code)
