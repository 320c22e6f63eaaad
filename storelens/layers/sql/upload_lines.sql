-- The header and the non-blank lines of every upload, split into unquoted fields.
WITH files AS (
    SELECT file_id,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
    FROM bill_files
), numbered AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_number
    FROM files
)
SELECT file_id, line_number,
       [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM numbered
WHERE line_number = 1 OR trim(line, ' ') <> ''
