WITH bills AS (
    SELECT *
    FROM judged_copies
    WHERE _ingested_at < TIMESTAMP '2024-03-25'
    QUALIFY copy_number = min(copy_number) OVER (PARTITION BY bill_id)
), readings AS (
    SELECT store_id, trade_date, hour, footfall
    FROM readings_with_sales
    WHERE _ingested_at < TIMESTAMP '2024-03-25'
      AND city IS NOT NULL AND trade_date IS NOT NULL AND hour BETWEEN 10 AND 21
    QUALIFY row_number() OVER (
        PARTITION BY store_id, trade_date, hour ORDER BY _ingested_at DESC, _row_hash) = 1
)
SELECT r.*, count(bill_id) AS bills, @money(bill_amount) AS revenue
FROM readings r
LEFT JOIN bills b
    ON b.store_id = r.store_id AND b.bill_ts::DATE = r.trade_date AND b.bill_hour = r.hour
GROUP BY ALL
