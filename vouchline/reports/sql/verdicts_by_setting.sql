-- Verdicts and points for 18 combinations of clock shift, look-back and payment threshold.
WITH subscriptions AS {subscriptions},
settings AS (
    FROM unnest([7, 8]) AS shifts (shift_hours),
        unnest([0, 6, 12]) AS lookbacks (lookback_months),
        unnest([0, 40, 80]) AS thresholds (min_subtotal)
),
trials AS (
    SELECT *, (dt + to_hours(shift_hours - 7))::DATE AS trial_day FROM settings, {trials}
),
matched AS (
    SELECT DISTINCT ON (shift_hours, lookback_months, min_subtotal, id_tracking_order)
        trials.*, billing_subscription_id, sub_category
    FROM trials
    LEFT JOIN (FROM subscriptions WHERE is_good_subscription) AS candidate
        ON candidate.email IS NOT DISTINCT FROM trials.email
        AND created::DATE IS NOT DISTINCT FROM trial_day
    ORDER BY
        ref_date DESC, created DESC,
        billing_subscription_id, customer_id NULLS FIRST, sub_category NULLS FIRST
),
judged AS (
    SELECT
        *,
        CASE
            WHEN EXISTS (
                FROM subscriptions
                WHERE email = matched.email
                    AND created::DATE < trial_day
                    AND ref_date::DATE - to_months(lookback_months) < trial_day
            ) THEN 'blocked'
            WHEN billing_subscription_id IS NULL THEN 'unmatched'
            WHEN EXISTS (
                FROM invoice
                WHERE subscription_id = billing_subscription_id
                    AND status = 'paid'
                    AND subtotal > min_subtotal
            ) THEN 'good'
            ELSE 'unpaid'
        END AS verdict
    FROM matched
)
SELECT
    shift_hours,
    lookback_months,
    min_subtotal,
    count(verdict) AS trials,
    count(*) FILTER (verdict = 'good') AS good,
    count(*) FILTER (verdict = 'blocked') AS recent_subscription,
    count(*) FILTER (verdict = 'unmatched') AS no_matching_subscription,
    count(*) FILTER (verdict = 'unpaid') AS no_good_payment,
    ifnull(sum(points) FILTER (verdict = 'good'), 0)::BIGINT AS points
FROM settings
LEFT JOIN judged USING (shift_hours, lookback_months, min_subtotal)
LEFT JOIN dim_points USING (sub_category)
GROUP BY ALL
