WITH listed AS (
    SELECT *, lag(format) OVER (PARTITION BY store_id ORDER BY listed_on) AS previous
    FROM (SELECT DISTINCT store_id, listed_on, format FROM store_snapshots WHERE format IS NOT NULL)
), changed AS (
    SELECT store_id, listed_on AS change_date, previous AS old_format, format AS new_format
    FROM listed
    WHERE format <> previous
    QUALIFY count(*) OVER (PARTITION BY store_id) = 1
), steady AS (
    SELECT store_id AS member, min(format) AS old_format
    FROM listed GROUP BY store_id HAVING count(DISTINCT format) = 1
), sides AS (
    SELECT m.store_id, member <> m.store_id AS is_control,
           sum(bills) FILTER (trade_date < change_date) AS bills_before,
           sum(footfall) FILTER (trade_date < change_date) AS visitors_before,
           sum(bills) FILTER (trade_date >= change_date) AS bills_after,
           sum(footfall) FILTER (trade_date >= change_date) AS visitors_after
    FROM (
        SELECT store_id, change_date, member FROM changed JOIN steady USING (old_format)
        UNION ALL SELECT store_id, change_date, store_id FROM changed
    ) m
    JOIN usable_hours h ON h.store_id = member
    GROUP BY m.store_id, member
), controls AS (
    SELECT store_id, count(*) AS stores, sum(bills_before) / sum(visitors_before) AS control_before,
           sum(bills_after) / sum(visitors_after) AS control_after
    FROM sides WHERE is_control AND visitors_before > 0 AND visitors_after > 0
    GROUP BY store_id
)
SELECT changed.*, coalesce(stores, 0) AS control_stores,
       bills_before / visitors_before AS rate_before, bills_after / visitors_after AS rate_after,
       control_before, control_after,
       rate_after / nullif(rate_before, 0) / nullif(control_after / nullif(control_before, 0), 0) AS lift
FROM changed
LEFT JOIN (SELECT * FROM sides WHERE NOT is_control) USING (store_id)
LEFT JOIN controls USING (store_id)
