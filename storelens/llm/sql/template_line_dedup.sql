WITH text_lines AS (
    SELECT doc_id, content, number, line,
           list_transform(
               regexp_extract_all(line, '[^\x20\x09-\x0D]+'), lambda t: if(regexp_matches(t, '[0-9]'), '<*>', t)
           ) AS tokens
    FROM (
        SELECT doc_id, content, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, md5(text) AS content, string_split(text, chr(10)) AS parts FROM documents)
    )
), cells AS (
    SELECT *, count(DISTINCT content || form) OVER (PARTITION BY size, lead_in, place, token) AS support
    FROM (
        SELECT doc_id, content, number, form, size, lead_in,
               unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (
            SELECT *, md5(array_to_string(tokens, ' ')) AS form, len(tokens) AS size, tokens[:2] AS lead_in
            FROM text_lines WHERE trim(replace(array_to_string(tokens, ' '), '<*>', ''), ' ') <> ''
        )
    )
), recurring AS (
    SELECT doc_id, number
    FROM (
        SELECT doc_id, content, number,
               string_agg(if(standing <= ceil(0.7 * size), token, '<*>'), ' ' ORDER BY place) AS template
        FROM (SELECT *, rank() OVER (PARTITION BY doc_id, number ORDER BY support DESC) AS standing FROM cells)
        GROUP BY ALL
    )
    QUALIFY count(DISTINCT content) OVER (PARTITION BY template) >= 5
), rebuilt AS (
    SELECT doc_id, count(recurring.number) AS dropped,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (recurring.number IS NULL), '') AS rest
    FROM text_lines LEFT JOIN recurring USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
