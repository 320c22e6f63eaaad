-- Every delivered copy with the verdict it would get. Copy 1 is the one that counts.
SELECT b.*, hour(b.bill_ts)::INTEGER AS bill_hour, s.city, s.format,
       CASE WHEN s.city IS NULL THEN 'unknown_store'
            WHEN hour(b.bill_ts) NOT BETWEEN 10 AND 21 THEN 'outside_trading_hours'
       END AS reject_reason,
       row_number() OVER (PARTITION BY bill_id ORDER BY _ingested_at DESC, _row_hash) AS copy_number
FROM typed_bills b
LEFT JOIN raw_stores s USING (store_id)
