-- The plans whose good trials earn no points.
SELECT
    product,
    sub_category,
    count(*) AS referrals,
    count(DISTINCT referrer_id) AS referrers,
    min(dt) AS first_trial,
    max(dt) AS last_trial,
    bool_or(
        lower(trim(sub_category, ' ')) IN (SELECT lower(trim(sub_category, ' ')) FROM dim_points)
    ) IS TRUE AS near_miss
FROM {priced_verdicts}
WHERE is_good_referral = 1 AND points IS NULL
GROUP BY product, sub_category
