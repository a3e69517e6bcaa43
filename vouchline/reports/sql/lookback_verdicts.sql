-- Each trial's verdict under both readings of the look-back rule.
WITH compared AS (
    SELECT
        id_tracking_order,
        referrer_id,
        count(DISTINCT earlier.billing_subscription_id) AS earlier_subscriptions,
        bool_or(dt::DATE > ref_date::DATE - INTERVAL 6 MONTH) IS TRUE AS blocked_as_written,
        bool_or(ref_date::DATE > dt::DATE - INTERVAL 6 MONTH) IS TRUE AS blocked_if_recent,
        rejection_reason AS reason_as_written,
        verdict.billing_subscription_id IS NOT NULL AS is_matched,
        is_paid
    FROM {verdicts} AS verdict
    LEFT JOIN {subscriptions} AS earlier
        ON earlier.email = verdict.email AND created::DATE < dt::DATE
    GROUP BY ALL
)
SELECT
    * EXCLUDE (is_matched, is_paid),
    CASE
        WHEN blocked_if_recent THEN 'recent_subscription'
        WHEN NOT is_matched THEN 'no_matching_subscription'
        WHEN NOT is_paid THEN 'no_good_payment'
    END AS reason_if_recent
FROM compared
