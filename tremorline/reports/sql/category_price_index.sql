WITH categories AS (
    SELECT DISTINCT ON (series_id) series_id, if(price_type = 'CURRENCY', 'CURRENCY',
           if(price_category = 'CURRENCY', 'OTHER', price_category)) AS category
    FROM (${stg_commodity_prices})
    ORDER BY ingested_at DESC, category DESC
),
days AS (
    SELECT category, price_date, count(*) AS priced, coalesce(sum(ln(1 + price_return)), 0) AS log_moves
    FROM (${daily_prices})
    JOIN categories USING (series_id)
    GROUP BY ALL
),
starts AS (
    SELECT category, min(price_date) AS first_date
    FROM (${daily_prices})
    JOIN categories USING (series_id)
    GROUP BY category, series_id
),
steps AS (
    SELECT *,
           (SELECT count(*) FROM starts WHERE starts.category = days.category AND first_date <= price_date) AS members
    FROM days
)
SELECT category, price_date, members, priced,
       100 * product(exp(log_moves / members)) OVER (PARTITION BY category ORDER BY price_date) AS index_level
FROM steps
