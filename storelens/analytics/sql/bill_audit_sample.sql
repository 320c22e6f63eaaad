SELECT * EXCLUDE (_ingested_at), count(*) OVER (PARTITION BY store_id) AS store_bills,
       store_bills / least(store_bills, 20) AS weight
FROM silver_bills
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY _row_hash, bill_id NULLS FIRST) <= 20
