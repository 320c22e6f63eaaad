SELECT store_id, count(*) AS readings,
       count(*) FILTER (counter_status = 'OFFLINE') AS offline_readings,
       count(*) FILTER (footfall = 'ERR') AS err_readings,
       count(*) FILTER (coalesce(footfall, '') <> 'ERR' AND @integer(footfall) IS NULL)
           AS junk_readings,
       count(*) FILTER (coalesce(counter_status, '') <> 'OFFLINE' AND @integer(footfall) > 0)
           AS usable_readings,
       usable_readings / readings AS usable_share
FROM raw_footfall
GROUP BY store_id
