-- The share of each verdict among the trials of referrers who have at least five.
SELECT
    referrer_id,
    trials,
    good / trials AS good_share,
    recent_subscription / trials AS recent_share,
    no_matching_subscription / trials AS unmatched_share,
    no_good_payment / trials AS unpaid_share
FROM {scorecard}
WHERE trials >= 5
