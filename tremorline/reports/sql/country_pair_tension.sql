WITH events AS (
    SELECT DISTINCT *, ${clean_code:actor1countrycode} AS one, ${clean_code:actor2countrycode} AS other,
           ${date_from_number:sqldate} AS event_date
    FROM world_events
),
weeks AS (
    SELECT least(one, other) AS country_a, greatest(one, other) AS country_b,
           date_trunc('week', event_date)::DATE AS week_start, count(*) AS events,
           count(*) FILTER (eventrootcode IN ('14', '17', '18', '19', '20')) AS conflict_events,
           avg(goldsteinscale) AS avg_goldstein
    FROM events
    WHERE one <> '' AND other <> '' AND one <> other AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.conflict_events - coalesce(earlier.conflict_events, 0) AS conflict_change
FROM weeks w
LEFT JOIN weeks earlier
    ON earlier.country_a = w.country_a AND earlier.country_b = w.country_b AND earlier.week_start = w.week_start - 7
