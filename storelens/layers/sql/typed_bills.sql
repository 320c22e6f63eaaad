SELECT bill_id, store_id, @time(bill_ts) AS bill_ts, @integer(items) AS items,
       @amount(bill_amount) AS bill_amount, received_at AS _ingested_at, _row_hash
FROM bronze_bills
