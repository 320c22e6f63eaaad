SELECT * FROM silver_audit WHERE metric IN ('bronze_footfall', 'err_readings', 'offline_readings')
