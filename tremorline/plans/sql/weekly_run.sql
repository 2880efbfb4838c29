WITH accepted AS (
    SELECT DISTINCT ds FROM (${json_responses}) WHERE source = 'REST_COUNTRIES' AND json_array_length(body) > 0
),
runs AS (
    SELECT DISTINCT ds AS run_date, (SELECT max(ds) FROM accepted WHERE accepted.ds <= r.ds) AS loaded_on
    FROM api_responses r
    WHERE source IN ('REST_COUNTRIES', 'WORLD_BANK')
),
states AS (
    SELECT pipeline_date AS loaded_on, * FROM (${country_snapshots})
    UNION ALL
    SELECT NULL, * FROM raw_country_reference
)
SELECT run_date, if(runs.loaded_on = run_date, 'success', 'refused') AS status, max(pipeline_date) AS snapshot_date,
       count(pipeline_date) AS table_rows, count(*) FILTER (country_name = 'Unknown') AS unknown_countries,
       count(gdp_usd) AS with_gdp, count(trade_pct_of_gdp) AS with_trade, count(imports_pct_of_gdp) AS with_imports
FROM runs
LEFT JOIN states ON states.loaded_on IS NOT DISTINCT FROM runs.loaded_on
GROUP BY ALL
