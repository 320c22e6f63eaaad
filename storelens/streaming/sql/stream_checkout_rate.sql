WITH windows AS (
    SELECT city,
           time_bucket(INTERVAL 15 MINUTES, bill_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM (SELECT DISTINCT bill_id, store_id, bill_ts, city FROM on_time_bills)
)
SELECT city, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS bills
FROM windows
GROUP BY ALL
