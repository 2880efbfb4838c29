WITH intensities AS (SELECT event_date, count(*) AS intensity FROM (${conflict_events}) GROUP BY event_date)
SELECT series_id, lag_days, count(intensity) AS pairs,
       CASE WHEN pairs >= 10 AND count(DISTINCT intensity) > 1
                 AND count(DISTINCT price_return) FILTER (intensity IS NOT NULL) > 1
            THEN corr(price_return, intensity) END AS correlation
FROM (SELECT *, unnest(range(8))::INT AS lag_days FROM (${daily_prices}))
LEFT JOIN intensities ON event_date = if(price_return IS NULL, NULL, price_date - lag_days)
GROUP BY series_id, lag_days
