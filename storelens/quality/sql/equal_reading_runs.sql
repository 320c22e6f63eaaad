-- Longest runs of consecutive trading hours with the same count, null being a count.
WITH steps AS (
    SELECT *, trade_date + to_hours(hour) AS started,
           if(hour = 10, started - INTERVAL 13 HOURS, started - INTERVAL 1 HOUR) AS hour_before
    FROM trusted_store_hour
), marked AS (
    SELECT *, (lag(started) OVER timeline, lag(footfall) OVER timeline)
        IS DISTINCT FROM (hour_before, footfall) AS opens
    FROM steps
    WINDOW timeline AS (PARTITION BY store_id ORDER BY started)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY store_id ORDER BY started) AS run FROM marked
)
SELECT store_id, min(started) AS first_hour, max(started) AS last_hour, count(*) AS hours, footfall,
       @total(bills) AS bills, @money(revenue) AS revenue
FROM numbered
GROUP BY store_id, run, footfall
