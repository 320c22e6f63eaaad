SELECT received_at::DATE AS received_date, count(*) AS row_count,
       count(DISTINCT _row_hash) AS distinct_hashes,
       min(_row_hash) AS min_row_hash, max(_row_hash) AS max_row_hash
FROM bronze_bills
GROUP BY ALL
