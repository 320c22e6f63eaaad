SELECT store_id, bill_ts::DATE AS trade_date, hour(bill_ts)::INTEGER AS hour,
       count(bill_id) AS bills, @money(bill_amount) AS revenue
FROM silver_bills
WHERE bill_ts IS NOT NULL
GROUP BY ALL
