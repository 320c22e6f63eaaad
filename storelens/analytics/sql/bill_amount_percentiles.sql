WITH sorted AS (
    SELECT store_id, count(*) AS bills, list(bill_amount ORDER BY bill_amount) AS amounts
    FROM silver_bills
    WHERE bill_amount IS NOT NULL
    GROUP BY store_id
)
SELECT store_id, bills, amounts[1] AS min_amount,
       amounts[(25 * bills + 99) // 100] AS p25, amounts[(50 * bills + 99) // 100] AS p50,
       amounts[(75 * bills + 99) // 100] AS p75, amounts[(90 * bills + 99) // 100] AS p90,
       amounts[(99 * bills + 99) // 100] AS p99, amounts[bills] AS max_amount
FROM sorted
