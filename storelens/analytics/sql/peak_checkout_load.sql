SELECT store_id, bill_ts::DATE AS trade_date,
       count(*) OVER (PARTITION BY store_id, bill_ts::DATE) AS day_bills, peak_bills,
       bill_ts AS peak_start
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY store_id, bill_ts::DATE ORDER BY epoch_us(bill_ts)
        RANGE BETWEEN CURRENT ROW AND 899999999 FOLLOWING) AS peak_bills
    FROM silver_bills
    WHERE bill_ts IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY store_id, bill_ts::DATE ORDER BY peak_bills DESC, bill_ts) = 1
