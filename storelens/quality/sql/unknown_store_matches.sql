WITH mentions AS (
    SELECT store_id, true AS is_bill, bill_amount FROM typed_bills
    UNION ALL
    SELECT store_id, false, NULL FROM raw_footfall
), spellings AS (
    SELECT store_id, store_id IN (SELECT store_id FROM raw_stores) AS listed,
           translate(trim(store_id, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS spelling
    FROM (SELECT store_id FROM mentions UNION SELECT store_id FROM raw_stores)
), suggestions AS (
    SELECT *, min(store_id) FILTER (listed) OVER (PARTITION BY spelling) AS suggested_store_id
    FROM spellings
)
SELECT store_id, count(*) FILTER (is_bill) AS bill_rows,
       count(*) FILTER (NOT is_bill) AS reading_rows,
       @money(bill_amount) AS amount, suggested_store_id
FROM mentions
JOIN suggestions USING (store_id)
WHERE NOT listed
GROUP BY ALL
