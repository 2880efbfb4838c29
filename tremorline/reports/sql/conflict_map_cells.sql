WITH events AS (
    SELECT *, date_trunc('month', event_date)::DATE AS month_start,
           floor(action_lat)::INT AS cell_lat, floor(action_lon)::INT AS cell_lon,
           count(*) OVER (PARTITION BY month_start, cell_lat, cell_lon, event_type) AS of_its_type
    FROM (${conflict_events})
    WHERE abs(action_lat) <= 90 AND abs(action_lon) <= 180
)
SELECT month_start, cell_lat, cell_lon, count(*) AS events, coalesce(sum(num_mentions), 0)::BIGINT AS mentions,
       min(goldstein_scale) AS worst_goldstein, first(event_type ORDER BY of_its_type DESC, event_type) AS main_type
FROM events
GROUP BY month_start, cell_lat, cell_lon
