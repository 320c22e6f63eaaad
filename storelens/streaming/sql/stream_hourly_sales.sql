WITH newest AS (
    SELECT *
    FROM on_time_bills
    WHERE bill_hour BETWEEN 10 AND 21
    QUALIFY copy_number = min(copy_number) OVER (
        PARTITION BY store_id, bill_ts::DATE, bill_hour, bill_id)
)
SELECT store_id, bill_ts::DATE AS trade_date, bill_hour AS hour, count(*) AS bills,
       @money(bill_amount) AS revenue
FROM newest
GROUP BY ALL
