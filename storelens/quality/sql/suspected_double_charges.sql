SELECT bill_id, store_id, bill_ts, items, bill_amount, lag(bill_id) OVER alike AS previous_bill_id,
       (epoch_us(bill_ts) - epoch_us(lag(bill_ts) OVER alike)) / 1e6 AS gap_seconds
FROM silver_bills
WHERE bill_id IS NOT NULL AND bill_ts IS NOT NULL AND items IS NOT NULL AND bill_amount > 0
WINDOW alike AS (
    PARTITION BY store_id, split_part(bill_id, '-', 1), items, bill_amount
    ORDER BY bill_ts, bill_id)
QUALIFY gap_seconds <= 60
