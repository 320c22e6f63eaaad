SELECT reject_reason, count(*) AS count FROM bill_rejects GROUP BY ALL ORDER BY reject_reason
