SELECT format,
       CASE WHEN items IS NULL THEN 'unknown' WHEN items < 0 THEN 'refund' WHEN items > 8 THEN '9+'
            ELSE items::VARCHAR END AS basket,
       count(*) AS bills, count(*) / sum(count(*)) OVER (PARTITION BY format) AS bill_share,
       @money(bill_amount) AS revenue, avg(bill_amount) AS avg_bill_amount
FROM silver_bills
JOIN raw_stores USING (store_id)
GROUP BY format, basket
