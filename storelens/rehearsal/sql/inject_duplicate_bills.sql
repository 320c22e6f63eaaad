SELECT bill_id, store_id, bill_ts, items, bill_amount, false AS is_copy FROM silver_bills
UNION ALL
SELECT bill_id, store_id, bill_ts, items, bill_amount, true
FROM silver_bills
JOIN store_positions USING (store_id)
WHERE hour(bill_ts) = 12 AND (store_index * 35 + (bill_ts::DATE - DATE '2024-02-26')) % 8 IN (3, -5)
QUALIFY row_number() OVER (
    PARTITION BY store_id, bill_ts::DATE ORDER BY bill_ts, bill_id NULLS FIRST) = 1
