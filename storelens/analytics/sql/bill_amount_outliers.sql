WITH quartiles AS (
    SELECT store_id, list(@exact(bill_amount) ORDER BY bill_amount) AS amounts,
           amounts[(count(*) + 3) // 4] AS q1, amounts[(3 * count(*) + 3) // 4] AS q3
    FROM silver_bills
    WHERE bill_amount > 0
    GROUP BY store_id
)
SELECT bill_id, store_id, bill_ts, items, bill_amount, (q3 + 3 * (q3 - q1))::DOUBLE AS upper_fence
FROM silver_bills
JOIN quartiles USING (store_id)
WHERE @exact(bill_amount) > q3 + 3 * (q3 - q1)
