-- Each referrer's trials by verdict, conversion rate and rewards.
SELECT
    referrer_id,
    count(*) AS trials,
    count(*) FILTER (is_good_referral = 1) AS good,
    count(*) FILTER (rejection_reason = 'recent_subscription') AS recent_subscription,
    count(*) FILTER (rejection_reason = 'no_matching_subscription') AS no_matching_subscription,
    count(*) FILTER (rejection_reason = 'no_good_payment') AS no_good_payment,
    good / trials AS good_rate,
    ifnull(total_points, 0) AS points,
    ifnull(total_credits, 0) AS credits,
    min(dt) AS first_trial,
    max(dt) AS last_trial
FROM {verdicts}
LEFT JOIN {referrer_totals} USING (referrer_id)
GROUP BY referrer_id, total_points, total_credits
