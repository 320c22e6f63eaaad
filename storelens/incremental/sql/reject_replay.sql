SELECT bill_id, store_id, bill_ts, items, bill_amount,
       coalesce(reject_reason, 'accepted') AS outcome
FROM judged_copies
ANTI JOIN (
    SELECT store_id
    FROM store_snapshots
    WHERE city IS NOT NULL AND listed_on = (SELECT min(listed_on) FROM store_snapshots)
) USING (store_id)
WHERE copy_number = 1
