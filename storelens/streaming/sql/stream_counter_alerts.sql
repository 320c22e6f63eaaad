WITH failed AS (
    SELECT DISTINCT store_id, trade_date, hour
    FROM silver_footfall
    WHERE store_id IS NOT NULL AND footfall IS NULL AND hour BETWEEN 10 AND 21
      AND _ingested_at BETWEEN trade_date + to_hours(hour) AND trade_date + to_hours(hour + 24)
), numbered AS (
    SELECT *, hour - row_number() OVER (PARTITION BY store_id, trade_date ORDER BY hour) AS run
    FROM failed
)
SELECT store_id, trade_date, min(hour) AS first_hour, max(hour) AS last_hour,
       count(*)::INTEGER AS hours
FROM numbered
GROUP BY store_id, trade_date, run
HAVING count(*) >= 3
