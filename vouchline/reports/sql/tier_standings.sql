-- Each referrer's tier and the next one.
WITH referrers AS (
    SELECT referrer_id, sum(points)::BIGINT AS total FROM {priced_verdicts} GROUP BY referrer_id
),
placed AS (
    SELECT
        *,
        (SELECT last(level ORDER BY points, level) FROM dim_credit WHERE points <= total) AS held,
        (
            SELECT first(tier ORDER BY points, level)
            FROM dim_credit AS tier
            WHERE total IS NULL OR points > total
        ) AS ahead
    FROM referrers
)
SELECT
    referrer_id,
    ifnull(total, 0) AS points,
    held AS current_level,
    ahead.level AS next_level,
    ahead.credits AS next_credits,
    ahead.points - ifnull(total, 0) AS points_needed
FROM placed
