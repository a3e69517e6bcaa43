-- The share of each month's good trials that pays in that month and the next twelve.
SELECT
    strftime(dt, '%Y-%m') AS cohort_month,
    month_offset::INT AS month_offset,
    count(*) AS cohort_size,
    count(*) FILTER (EXISTS (
        FROM {qualifying_invoices}
        WHERE billing_subscription_id = trial.billing_subscription_id
            AND date_diff('month', dt::DATE, due_date::DATE) = month_offset
    )) AS paying,
    paying / cohort_size AS paying_share
FROM {verdicts} AS trial, range(13) AS offsets (month_offset)
WHERE is_good_referral = 1 AND dt IS NOT NULL
GROUP BY cohort_month, month_offset
