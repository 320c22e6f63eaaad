WITH lists AS (
    SELECT listed_on, lead(listed_on) OVER (ORDER BY listed_on) AS next_list
    FROM (SELECT DISTINCT listed_on FROM store_snapshots)
), entries AS (
    SELECT *, (lag(next_list) OVER timeline, lag(city) OVER timeline, lag(format) OVER timeline)
        IS DISTINCT FROM (listed_on, city, format) AS opens
    FROM (SELECT DISTINCT * FROM store_snapshots)
    JOIN lists USING (listed_on)
    WINDOW timeline AS (PARTITION BY store_id ORDER BY listed_on)
), numbered AS (
    SELECT *, (count_if(opens) OVER (PARTITION BY store_id ORDER BY listed_on))::INTEGER AS version
    FROM entries
)
SELECT store_id, version, city, format, min(listed_on) AS valid_from,
       last(next_list ORDER BY listed_on) AS valid_to, bool_or(next_list IS NULL) AS is_current
FROM numbered
GROUP BY ALL
