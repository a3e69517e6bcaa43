-- The fate of each pending ledger row when every third request is refused.
SELECT
    pk,
    affiliate_code,
    batch_id,
    if(batch_id % 3 = 1, 500, 200) AS status_code,
    (status_code = 200)::BIGINT AS acknowledgements
FROM {pending_rows}
JOIN {batched_payouts} ON affiliate_code = referrer_id
