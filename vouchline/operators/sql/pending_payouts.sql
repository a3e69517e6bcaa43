-- The pending ledger rows, rolled up to one record per referrer.
SELECT
    referrer_id AS affiliate_code,
    sum(ifnull(credits, 0) * 100)::BIGINT AS credits,
    sum(ifnull(points, 0))::BIGINT AS points,
    max(points_agg_new) AS cumulative_points
FROM {pending_rows}
GROUP BY referrer_id
