WITH shocks AS (
    SELECT country_code, event_date AS shock_date, count(*) AS extreme_events
    FROM (${conflict_events})
    JOIN tracked_countries USING (country_code)
    WHERE is_hotspot AND goldstein_scale <= -8
    GROUP BY country_code, event_date
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, event_date) <= 3
)
SELECT country_code, shock_date, series_id, extreme_events,
       arg_max(price_value, price_date) FILTER (price_date < shock_date) AS price_before,
       arg_max(price_value, price_date) FILTER (price_date > shock_date) AS price_after,
       CASE WHEN price_before > 0 AND price_after > 0 THEN price_after / price_before - 1 END AS price_change
FROM shocks
JOIN (${daily_prices}) ON price_date BETWEEN shock_date - 7 AND shock_date + 7
GROUP BY country_code, shock_date, series_id, extreme_events
HAVING price_before IS NOT NULL AND price_after IS NOT NULL
