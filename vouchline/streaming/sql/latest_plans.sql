-- Each subscription's newest item, its number of items and whether its plan is eligible.
SELECT DISTINCT ON (subscription_id)
    subscription_id,
    plan_id,
    created,
    count(*) OVER (PARTITION BY subscription_id) AS item_count,
    EXISTS (
        FROM dim_products WHERE product = plan_id AND subscription_type = 'subscription'
    ) AS is_good_subscription
FROM subscription_item
WHERE subscription_id IS NOT NULL
ORDER BY created DESC NULLS LAST, plan_id NULLS FIRST
