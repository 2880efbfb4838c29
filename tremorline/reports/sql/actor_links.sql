-- The weighted graph that actor_influence_rank scores.
SELECT ${clean_code:actor1name} AS actor, ${clean_code:actor2name} AS other, count(DISTINCT globaleventid) AS events
FROM world_events
WHERE actor <> '' AND other <> '' AND actor <> other
GROUP BY ALL
