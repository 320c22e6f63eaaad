SELECT city, count(*) AS store_hours, count(*) FILTER (sensor_ok) AS usable_store_hours,
       sum(if(sensor_ok, footfall, 0))::BIGINT AS total_footfall,
       @total(bills) AS total_bills, @money(revenue) AS total_revenue
FROM gold_csv_export
GROUP BY city
