-- Why each trial that was rejected for lack of a subscription found none.
WITH subscriptions AS {subscriptions},
unmatched AS (
    SELECT
        *,
        (
            SELECT min(abs(epoch_us(created) - epoch_us(dt))) // 1000000
            FROM subscriptions
            WHERE email = trial.email AND is_good_subscription
        ) AS gap_seconds
    FROM {verdicts} AS trial
    WHERE rejection_reason = 'no_matching_subscription'
)
SELECT
    id_tracking_order,
    referrer_id,
    CASE
        WHEN EXISTS (FROM subscriptions WHERE email = trial.email AND created::DATE = dt::DATE)
            THEN 'ineligible_product'
        WHEN gap_seconds < 86400 THEN 'adjacent_day'
        WHEN subscription_id IN (SELECT billing_subscription_id FROM subscriptions)
            AND NOT EXISTS (
                FROM subscriptions
                WHERE email = trial.email AND billing_subscription_id = trial.subscription_id
            )
            THEN 'other_email'
        WHEN subscription_id IN (SELECT id FROM subscription_history)
            AND NOT EXISTS (FROM subscription_item WHERE subscription_id = trial.subscription_id)
            THEN 'no_item'
        ELSE 'unexplained'
    END AS cause,
    gap_seconds
FROM unmatched AS trial
