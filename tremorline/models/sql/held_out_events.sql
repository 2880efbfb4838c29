-- The events that event_coverage_model scores, with their true labels.
SELECT DISTINCT globaleventid, nummentions >= 10 AS widely_covered
FROM world_events
WHERE dateadded >= TIMESTAMPTZ '2025-07-12 00:00:00+00'
