SELECT *
FROM judged_copies
WHERE bill_id IS NOT NULL AND city IS NOT NULL
  AND _ingested_at BETWEEN bill_ts AND bill_ts + INTERVAL 24 HOURS
