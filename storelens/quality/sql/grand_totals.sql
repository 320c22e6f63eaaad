SELECT 'silver' AS layer, count(*) AS bills, @money(bill_amount) AS revenue FROM silver_bills
UNION ALL
SELECT 'gold', @total(bills), @money(revenue) FROM gold_store_hour
