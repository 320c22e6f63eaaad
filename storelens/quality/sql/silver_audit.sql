SELECT 'bronze_footfall' AS metric, count(*) AS value FROM raw_footfall
UNION ALL SELECT 'err_readings', count(*) FROM raw_footfall WHERE footfall = 'ERR'
UNION ALL SELECT 'offline_readings', count(*) FROM raw_footfall WHERE counter_status = 'OFFLINE'
UNION ALL SELECT 'silver_footfall', count(*) FROM silver_footfall
UNION ALL SELECT 'bronze_bills', count(*) FROM raw_bills
UNION ALL SELECT 'deduplicated_bills', count(*) FROM judged_copies WHERE copy_number = 1
UNION ALL SELECT 'duplicates_removed', count(*) FROM judged_copies WHERE copy_number > 1
UNION ALL SELECT 'silver_bills', count(*) FROM silver_bills
UNION ALL SELECT 'unknown_store', count(*) FROM bill_rejects WHERE reject_reason = 'unknown_store'
UNION ALL SELECT 'outside_trading_hours', count(*) FROM bill_rejects
          WHERE reject_reason = 'outside_trading_hours'
