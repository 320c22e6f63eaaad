SELECT * FROM silver_audit WHERE metric NOT LIKE '%footfall' AND metric NOT LIKE '%readings'
