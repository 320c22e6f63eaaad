WITH shapes AS (
    SELECT file_id,
           bool_or(line_number = 1 AND fields IS NOT DISTINCT FROM
               ['bill_id', 'store_id', 'bill_ts', 'items', 'bill_amount']) AS good_header,
           count(*) FILTER (line_number > 1) AS data_lines,
           count(*) FILTER (line_number > 1 AND len(fields) < 5) AS short_lines,
           count(*) FILTER (line_number > 1 AND len(fields) > 5) AS long_lines
    FROM upload_lines
    GROUP BY file_id
), files AS (
    SELECT *,
           first_value(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id)
               AS original
    FROM bill_files
)
SELECT file_id, file_name,
       CASE WHEN regexp_full_match(content, '\x{FEFF}?[ \r\n]*') THEN 'empty'
            WHEN NOT good_header THEN 'bad_header'
            WHEN original <> file_id THEN 'repeat'
            ELSE 'loaded' END AS status,
       if(status = 'repeat', original, NULL) AS repeat_of, data_lines, short_lines, long_lines
FROM files
JOIN shapes USING (file_id)
