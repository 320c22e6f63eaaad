SELECT store_id, city, format, trade_date, hour, isodow(trade_date) > 5 AS is_weekend, footfall,
       coalesce(bills, 0) AS bills, coalesce(revenue, 0) AS revenue,
       if(footfall > 0, coalesce(bills, 0) / footfall, NULL) AS conversion_rate,
       coalesce(footfall > 0, false) AS sensor_ok, _ingested_at, _row_hash
FROM silver_footfall
LEFT JOIN hourly_sales USING (store_id, trade_date, hour)
LEFT JOIN raw_stores USING (store_id)
