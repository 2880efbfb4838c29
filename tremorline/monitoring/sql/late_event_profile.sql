WITH arrivals AS (
    SELECT DISTINCT global_event_id, event_type, num_mentions,
           (epoch_us(dateadded) - epoch_us(event_date + INTERVAL 31 HOUR)) / 86400e6 AS days_after_run
    FROM (${feed_conflicts})
    JOIN world_events ON globaleventid = global_event_id
),
delays AS (SELECT *, greatest(0, ceil(days_after_run))::INT AS runs_late FROM arrivals)
SELECT event_type, runs_late, count(*) AS events, coalesce(sum(num_mentions), 0)::BIGINT AS mentions,
       (SELECT avg((every.runs_late <= delays.runs_late)::INT) FROM delays every
        WHERE every.event_type = delays.event_type) AS share_arrived
FROM delays
GROUP BY event_type, runs_late
