-- The pending payouts in sorted batches of 100.
SELECT *, (row_number() OVER (ORDER BY affiliate_code) - 1) // 100 AS batch_id
FROM {pending_payouts}
