-- How far each month's trials got.
SELECT
    ifnull(strftime(dt, '%Y-%m'), 'unknown') AS trial_month,
    count(*) AS trials,
    count(billing_subscription_id) AS matched,
    count(*) FILTER (is_paid) AS paid,
    count(*) FILTER (is_good_referral = 1) AS good,
    count(points) AS awarded,
    sum(ifnull(points, 0))::BIGINT AS points,
    count(DISTINCT referrer_id) AS referrers
FROM {priced_verdicts}
GROUP BY trial_month
