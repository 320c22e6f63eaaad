WITH arrivals AS (
    SELECT 'footfall' AS feed, trade_date + to_hours(hour) AS started, _ingested_at
    FROM silver_footfall
    WHERE hour BETWEEN 0 AND 23
    UNION ALL
    SELECT 'bills', date_trunc('hour', bill_ts), _ingested_at FROM typed_bills
), delays AS (
    SELECT feed, started::DATE AS trade_date,
           floor((epoch_us(_ingested_at) - epoch_us(started)) / 1e6)::BIGINT - 3600 AS delay
    FROM arrivals
    WHERE started IS NOT NULL
)
SELECT feed, trade_date, count(*) AS row_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay, count(*) FILTER (delay > 86400) AS late_rows,
       count(*) FILTER (delay < 0) AS early_rows
FROM delays
GROUP BY feed, trade_date
