-- Every actor's true daily count, of which approx_frequent_actors finds the largest.
SELECT arrival_date, actor, count(*) AS appearances,
       (sum(count(*)) OVER (PARTITION BY arrival_date))::BIGINT AS day_total
FROM (
    SELECT ${utc_date:dateadded} AS arrival_date, unnest([${clean_code:actor1name}, ${clean_code:actor2name}]) AS actor
    FROM world_events)
WHERE actor <> ''
GROUP BY arrival_date, actor
