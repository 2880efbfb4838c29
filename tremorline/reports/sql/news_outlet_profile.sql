WITH events AS (
    SELECT DISTINCT *, lower(regexp_extract(sourceurl, '(?i)^https?://(?:www\.)?([^/?#:\s]+)', 1)) AS outlet
    FROM world_events
),
compared AS (
    SELECT *, avgtone - avg(avgtone) OVER (PARTITION BY eventrootcode) AS tone_gap FROM events WHERE outlet <> ''
)
SELECT outlet, count(*) AS events,
       count(*) FILTER (eventrootcode IN ('14', '17', '18', '19', '20')) / count(*) AS conflict_share,
       avg(avgtone) AS avg_tone, avg(tone_gap) AS tone_bias
FROM compared
GROUP BY outlet
