WITH days AS (
    SELECT country_code, event_date, count(*) AS events FROM (${conflict_events})
    WHERE country_code IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(events), 0) FROM days earlier
               WHERE earlier.country_code = days.country_code
                 AND days.event_date - earlier.event_date BETWEEN 1 AND 28) AS recent
    FROM days
)
SELECT country_code, event_date, events, recent / 28 AS baseline, events / nullif(baseline, 0) AS ratio
FROM compared
WHERE events >= 3 AND events * 28 >= 3 * recent AND event_date >= (SELECT min(event_date) + 28 FROM days)
