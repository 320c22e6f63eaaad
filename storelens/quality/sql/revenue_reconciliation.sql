SELECT b.store_id,
       CASE WHEN copy_number > 1 THEN 'duplicate'
            WHEN reject_reason IS NOT NULL THEN reject_reason
            WHEN bill_ts IS NULL THEN 'no_time'
            WHEN sensor_ok IS NULL THEN 'no_reading'
            WHEN NOT sensor_ok THEN 'unusable_sensor'
            ELSE 'analysed' END AS fate,
       count(*) AS bill_rows, coalesce(sum(@exact(bill_amount)), 0)::DOUBLE AS amount
FROM judged_copies b
LEFT JOIN trusted_store_hour t
    ON t.store_id = b.store_id AND t.trade_date = b.bill_ts::DATE AND t.hour = b.bill_hour
GROUP BY ALL
