-- The good trials that changed their plan, with the points of their first and latest plan.
WITH sign_ups AS (
    SELECT DISTINCT ON (subscription_id)
        subscription_id AS billing_subscription_id, plan_id AS sign_up_product, points AS worth
    FROM subscription_item
    LEFT JOIN dim_products ON product = plan_id AND subscription_type = 'subscription'
    LEFT JOIN dim_points USING (sub_category)
    ORDER BY created NULLS FIRST, plan_id NULLS FIRST, sub_category NULLS FIRST
)
SELECT
    sign_up_product,
    product,
    count(*) AS referrals,
    sum(ifnull(worth, 0))::BIGINT AS sign_up_points,
    sum(ifnull(points, 0))::BIGINT AS points
FROM {priced_verdicts}
JOIN sign_ups USING (billing_subscription_id)
WHERE is_good_referral = 1 AND sign_up_product IS DISTINCT FROM product
GROUP BY sign_up_product, product
