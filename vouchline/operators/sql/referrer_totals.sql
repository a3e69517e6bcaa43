-- The points and credits of each referrer with an award. Credits are null below the first tier.
SELECT
    *,
    (SELECT sum(credits) FROM dim_credit WHERE points <= total_points)::BIGINT AS total_credits
FROM (SELECT referrer_id, sum(points)::BIGINT AS total_points FROM {awards} GROUP BY referrer_id)
