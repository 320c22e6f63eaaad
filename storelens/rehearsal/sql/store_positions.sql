SELECT store_id, row_number() OVER (ORDER BY store_id) - 1 AS store_index FROM raw_stores
