WITH counts AS (
    SELECT country_code AS area, date_trunc('month', event_date)::DATE AS month_start, count(*) AS events
    FROM (${conflict_events})
    GROUP BY ALL
),
pairs AS (
    SELECT *, area <> country_code AND list_contains(
               list_transform(string_split(borders, ','), lambda entry: ${clean_code:entry}), area) AS next_door
    FROM (${stg_country_reference}), counts
)
SELECT country_code, month_start, trade_vulnerability,
       coalesce(sum(events) FILTER (area = country_code), 0)::BIGINT AS own_events,
       coalesce(sum(events) FILTER (next_door), 0)::BIGINT AS neighbor_events,
       count(*) FILTER (next_door) AS neighbors_in_conflict,
       CASE WHEN population > 0 THEN own_events * 1e6 / population END AS events_per_million
FROM pairs
GROUP BY country_code, month_start, trade_vulnerability, population
