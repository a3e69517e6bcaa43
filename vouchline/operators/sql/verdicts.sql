-- Each trial with its best same-day subscription, the evidence about it and the verdict.
WITH subscriptions AS {subscriptions},
payments AS {qualifying_invoices},
matched AS (
    SELECT DISTINCT ON (id_tracking_order)
        trial.*,
        candidate.customer_id,
        candidate.billing_subscription_id,
        candidate.created AS subscription_created,
        candidate.product,
        candidate.sub_category
    FROM {trials} AS trial
    LEFT JOIN (FROM subscriptions WHERE is_good_subscription) AS candidate
        ON candidate.email IS NOT DISTINCT FROM trial.email
        AND candidate.created::DATE IS NOT DISTINCT FROM trial.dt::DATE
    ORDER BY
        candidate.ref_date DESC,
        candidate.created DESC,
        candidate.billing_subscription_id,
        candidate.customer_id NULLS FIRST,
        candidate.sub_category NULLS FIRST
),
evidence AS (
    SELECT
        *,
        (
            SELECT min(due_date) FROM payments
            WHERE billing_subscription_id = matched.billing_subscription_id
        ) AS first_paid,
        EXISTS (
            FROM payments WHERE billing_subscription_id = matched.billing_subscription_id
        ) AS is_paid,
        EXISTS (
            FROM subscriptions
            WHERE email = matched.email
                AND created::DATE < matched.dt::DATE
                AND ref_date::DATE - INTERVAL 6 MONTH < matched.dt::DATE
        ) AS is_blocked
    FROM matched
)
SELECT
    *,
    (is_paid AND NOT is_blocked)::INT AS is_good_referral,
    CASE
        WHEN is_blocked THEN 'recent_subscription'
        WHEN billing_subscription_id IS NULL THEN 'no_matching_subscription'
        WHEN NOT is_paid THEN 'no_good_payment'
    END AS rejection_reason
FROM evidence
