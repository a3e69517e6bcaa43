-- The trials with several same-day subscriptions, and whether a paid one lost.
SELECT
    id_tracking_order,
    referrer_id,
    trial.billing_subscription_id,
    count(DISTINCT candidate.billing_subscription_id) AS candidates,
    count(DISTINCT payment.billing_subscription_id) AS paid_candidates,
    paid_candidates > 0 AND NOT is_paid AS paid_passed_over,
    rejection_reason
FROM {verdicts} AS trial
JOIN {subscriptions} AS candidate
    ON candidate.email IS NOT DISTINCT FROM trial.email
    AND created::DATE IS NOT DISTINCT FROM dt::DATE
LEFT JOIN {qualifying_invoices} AS payment
    ON payment.billing_subscription_id = candidate.billing_subscription_id
WHERE is_good_subscription
GROUP BY id_tracking_order, referrer_id, trial.billing_subscription_id, is_paid, rejection_reason
HAVING candidates > 1
