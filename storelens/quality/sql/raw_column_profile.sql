-- The outer joins keep one row without a mark for a table that is empty.
WITH cells AS (
    SELECT 'raw_stores' AS table_name, unnest(['store_id', 'city', 'format']) AS column_name,
           unnest([store_id, city, format]) AS cell, mark
    FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS mark FROM raw_stores) ON true
    UNION ALL
    SELECT 'raw_footfall', unnest(['store_id', 'trade_date', 'hour', 'counter_status', 'footfall']),
           unnest([store_id, trade_date, hour, counter_status, footfall]), mark
    FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS mark FROM raw_footfall) ON true
    UNION ALL
    SELECT 'raw_bills', unnest(['bill_id', 'store_id', 'bill_ts', 'items', 'bill_amount']),
           unnest([bill_id, store_id, bill_ts, items, bill_amount]), mark
    FROM (SELECT 1) LEFT JOIN (SELECT *, 1 AS mark FROM raw_bills) ON true
)
SELECT table_name, column_name, count(mark) AS row_count, count(mark) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       count(cell) FILTER (
           CASE WHEN column_name = 'trade_date' THEN @date(cell) IS NULL
                WHEN column_name IN ('hour', 'footfall', 'items') THEN @integer(cell) IS NULL
                WHEN column_name = 'bill_ts' THEN @time(cell) IS NULL
                WHEN column_name = 'bill_amount' THEN @amount(cell) IS NULL
           END) AS unreadable_count,
       max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL
