WITH days AS (
    SELECT *, DATE '2024-02-26' + unnest(range(35))::INTEGER AS trade_date FROM raw_stores
)
SELECT *, unnest(range(10, 22))::INTEGER AS hour, isodow(trade_date) > 5 AS is_weekend
FROM days
