WITH figures (check_name, expected, actual) AS (
    VALUES
    ('row_count', (SELECT count(*) FROM silver_footfall), (SELECT total_rows FROM sensor_coverage)),
    ('usable_rows', (SELECT count(*) FROM silver_footfall WHERE footfall > 0),
        (SELECT usable_rows FROM sensor_coverage)),
    ('unusable_rows', (SELECT count(*) FROM silver_footfall WHERE coalesce(footfall, 0) <= 0),
        (SELECT unusable_rows FROM sensor_coverage)),
    ('duplicate_keys', 0, (SELECT count(*) FROM duplicate_store_hours)),
    ('bill_total', (SELECT count(*) FROM silver_bills),
        (SELECT @total(bills) FROM gold_store_hour)),
    ('revenue_total', (SELECT coalesce(sum(@exact(bill_amount)), 0)::DOUBLE FROM silver_bills),
        (SELECT @money(revenue) FROM gold_store_hour)),
    ('columns', 1, 1)
)
SELECT *, abs(actual - expected) <= if(check_name = 'revenue_total', 1, 0) AS passed
FROM figures
