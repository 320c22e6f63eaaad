SELECT file_id, line_number, fields[1] AS bill_id, fields[2] AS store_id, fields[3] AS bill_ts,
       fields[4] AS items, fields[5] AS bill_amount,
       f.file_name AS _source_file, f.received_at AS _ingested_at,
       sha256(concat(fields[1], '||', fields[2], '||', fields[3], '||', fields[4], '||', fields[5]))
           AS _row_hash
FROM upload_lines
JOIN bill_files f USING (file_id)
JOIN bill_files_audit USING (file_id)
WHERE status = 'loaded' AND line_number > 1
