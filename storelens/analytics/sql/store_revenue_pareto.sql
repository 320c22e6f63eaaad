WITH totals AS (
    SELECT store_id, round(sum(@exact(bill_amount)), 2) AS earned
    FROM silver_bills
    GROUP BY store_id
), ordered AS (
    SELECT *, row_number() OVER best_first AS position, sum(earned) OVER best_first AS so_far,
           sum(earned) OVER () AS chain
    FROM totals
    WHERE earned > 0
    WINDOW best_first AS (ORDER BY earned DESC, store_id)
)
SELECT store_id, position, earned::DOUBLE AS revenue, earned::DOUBLE / chain AS revenue_share,
       so_far::DOUBLE / chain AS cumulative_share,
       CASE WHEN (so_far - earned) * 100 < chain * 80 THEN 'A'
            WHEN (so_far - earned) * 100 < chain * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ordered
