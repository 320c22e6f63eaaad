WITH stored AS (
    SELECT trade_date, true AS rebuilt, footfall, bills, revenue FROM trusted_store_hour
    UNION ALL
    SELECT trade_date, false, footfall, bills, revenue FROM store_hours_at_cutoff
)
SELECT trade_date, rebuilt, count(*) AS store_hours,
       sum(if(footfall > 0, footfall, 0))::BIGINT AS usable_footfall,
       @total(bills) AS bills, @money(revenue) AS revenue
FROM stored
WHERE rebuilt = (trade_date BETWEEN DATE '2024-03-21' AND DATE '2024-03-27')
GROUP BY ALL
