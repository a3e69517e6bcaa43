-- Each batch as a JSON body, with the ledger keys behind it.
WITH keys AS (
    SELECT referrer_id AS affiliate_code, list(pk) AS pks FROM {pending_rows} GROUP BY referrer_id
)
SELECT
    batch_id,
    count(*) AS record_count,
    json_object('payload', list(
        struct_pack(affiliate_code, credits, points, cumulative_points) ORDER BY affiliate_code
    ))::VARCHAR AS body,
    list_sort(flatten(list(pks))) AS pks
FROM {batched_payouts}
JOIN keys USING (affiliate_code)
GROUP BY batch_id
