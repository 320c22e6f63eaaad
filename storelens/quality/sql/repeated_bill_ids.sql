WITH deliveries AS (
    SELECT bill_id, received_at, [store_id, bill_ts, items, bill_amount] AS content,
           received_at = max(received_at) OVER (PARTITION BY bill_id) AS is_last
    FROM raw_bills
)
SELECT bill_id, count(*) AS copies, count(DISTINCT content) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT content) FILTER (is_last) > 1 AS tied
FROM deliveries
GROUP BY bill_id
HAVING count(*) > 1
