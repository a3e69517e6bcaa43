-- The subscriptions that run on each day of 2024 and 2025, in all and from good trials.
WITH days AS (SELECT DATE '2024-01-01' + number::INT AS active_day FROM range(731) AS r (number)),
terms AS (
    SELECT
        created::DATE AS begins,
        coalesce(cancel_at, canceled_at, 'infinity')::DATE AS ends,
        id IN (SELECT billing_subscription_id FROM {verdicts} WHERE is_good_referral = 1)
            AS referred
    FROM {current_versions}
)
SELECT active_day, count(begins) AS active, count(*) FILTER (referred) AS active_referred
FROM days
LEFT JOIN terms ON begins <= active_day AND active_day < ends
GROUP BY active_day
