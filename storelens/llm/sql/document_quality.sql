WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS filled
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER ahead || ' ' || lead(word, 2) OVER ahead AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), plain_lines AS (
    SELECT doc_id, source, content, line,
           trim(regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', ' ', 'g'), '[0-9]+', '0', 'g')) AS plain
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(filled) AS line FROM texts)
    WHERE plain <> ''
), losses AS (
    SELECT doc_id, count(*) AS lost_lines, sum(length(line)) AS lost_chars
    FROM (
        SELECT * FROM plain_lines
        QUALIFY count(DISTINCT content) OVER (PARTITION BY source, plain)
              > greatest(5, least(1000, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)))
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(filled) - len(list_distinct(filled)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       coalesce(lost_lines, 0) AS n_lines_removed,
       2 * coalesce(lost_chars, 0) > length(body) AS depleted,
       NOT base_failed AND NOT depleted AS kept
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
