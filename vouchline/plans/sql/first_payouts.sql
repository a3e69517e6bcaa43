-- The records that a first daily run delivers.
SELECT
    referrer_id AS affiliate_code,
    ifnull(credits, 0) * 100 AS credits,
    points,
    points AS cumulative_points
FROM {opening_ledger}
