WITH arrived AS (
    SELECT DISTINCT c.* REPLACE (dateadded AS ingested_at, ${utc_date:dateadded} AS pipeline_date)
    FROM (${feed_conflicts}) c
    JOIN (SELECT DISTINCT globaleventid, dateadded FROM world_events) ON globaleventid = global_event_id
)
${staged_conflicts:arrived}
