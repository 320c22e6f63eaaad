SELECT store_id, trade_date, hour, coalesce(bills, 0) AS bills, coalesce(revenue, 0) AS revenue
FROM store_hour_grid
ANTI JOIN silver_footfall USING (store_id, trade_date, hour)
LEFT JOIN hourly_sales USING (store_id, trade_date, hour)
