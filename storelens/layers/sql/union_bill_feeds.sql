SELECT *, NULL::BIGINT AS file_id FROM raw_bills
UNION ALL
SELECT l.fields[list_position(h.fields, 'bill_id')], l.fields[list_position(h.fields, 'store_id')],
       l.fields[list_position(h.fields, 'bill_ts')], l.fields[list_position(h.fields, 'items')],
       l.fields[list_position(h.fields, 'bill_amount')], f.received_at, file_id
FROM upload_lines l
JOIN upload_lines h USING (file_id)
JOIN bill_files f USING (file_id)
WHERE l.line_number > 1 AND h.line_number = 1 AND list_contains(h.fields, 'bill_id')
