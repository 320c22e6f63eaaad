WITH numbers AS (
    SELECT DISTINCT bill_id[:8] AS till, try_cast(bill_id[10:] AS INTEGER) AS number
    FROM raw_bills
    WHERE regexp_full_match(bill_id, 'T[0-9]{7}-[0-9]{6}')
), neighbours AS (
    SELECT *, lead(number) OVER (PARTITION BY till ORDER BY number) AS next_number FROM numbers
)
SELECT till, number + 1 AS first_missing, next_number - 1 AS last_missing,
       next_number - number - 1 AS missing_bills
FROM neighbours
WHERE next_number > number + 1
