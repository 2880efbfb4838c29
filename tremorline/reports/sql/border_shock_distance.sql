WITH RECURSIVE listed AS (
    SELECT ${clean_code:country_code} AS one, ${clean_code:entry} AS other
    FROM raw_country_reference, unnest(string_split(borders, ',')) AS entries(entry)
),
both_ways AS (SELECT one, other FROM listed UNION SELECT other, one FROM listed),
origins AS (
    SELECT event_date, country_code AS origin_code
    FROM (${conflict_events})
    WHERE goldstein_scale <= -8 AND country_code IN (SELECT one FROM both_ways)
    GROUP BY event_date, country_code
    QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, country_code) <= 3
),
walks(origin_code, country_code, hops) AS (
    SELECT origin_code, origin_code, 0 FROM origins
    UNION
    SELECT origin_code, other, hops + 1
    FROM walks JOIN both_ways ON one = country_code
    WHERE other <> '' AND hops < (SELECT count(DISTINCT one) FROM both_ways)
)
SELECT DISTINCT ON (event_date, country_code) event_date, country_code, hops, origin_code
FROM origins
JOIN (SELECT origin_code, country_code, min(hops) AS hops FROM walks GROUP BY ALL) USING (origin_code)
ORDER BY hops, origin_code
