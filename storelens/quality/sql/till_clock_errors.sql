WITH marked AS (
    SELECT *, string_split(bill_id, '-')[1] AS till, _ingested_at::DATE AS arrival_day,
           CASE WHEN bill_ts > _ingested_at THEN 'fast'
                WHEN bill_ts < _ingested_at - INTERVAL 90 DAYS THEN 'reset'
           END AS kind
    FROM judged_copies
    WHERE copy_number = 1 AND bill_ts IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY store_id, till) AS till_bills,
           count(*) OVER (PARTITION BY store_id, till, arrival_day) AS day_bills,
           count(*) OVER (PARTITION BY store_id, till, arrival_day, kind) AS alike
    FROM marked
)
SELECT store_id, till, kind, count(*) AS mistimed_bills,
       count(*) / max(till_bills) AS share_affected,
       avg(epoch_us(bill_ts) - epoch_us(_ingested_at)) / 3.6e9 AS offset_hours,
       @money(bill_amount) AS mistimed_amount,
       min(_ingested_at) AS first_seen_at, max(_ingested_at) AS last_seen_at,
       count(DISTINCT arrival_day) FILTER (alike >= 3 AND 5 * alike >= day_bills) AS faulty_days,
       faulty_days = 0 AS isolated
FROM counted
WHERE kind IS NOT NULL
GROUP BY store_id, till, kind
