WITH numbered AS (
    SELECT *, (store_index * 35 + (trade_date - DATE '2024-02-26')) * 12 + hour - 10 AS ordinal,
           (ordinal % 216 + 216) % 216 AS place
    FROM usable_hours
    JOIN store_positions USING (store_id)
)
SELECT store_id, trade_date, hour, ordinal, if(place % 54 = 0, 'OFFLINE', 'OK') AS counter_status,
       CASE WHEN place % 54 = 0 THEN '0' WHEN place % 54 = 1 OR place = 2 THEN 'ERR'
            ELSE footfall::VARCHAR END AS footfall
FROM numbered
