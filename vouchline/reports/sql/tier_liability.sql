-- The referrers at and just below each tier, and what they are or would be owed.
WITH totals AS {referrer_totals},
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM totals WHERE total_points >= tier.points) AS reached,
        (
            SELECT count(*) FROM totals
            WHERE tier.points - total_points BETWEEN 1 AND (SELECT max(points) FROM dim_points)
        ) AS near
    FROM dim_credit AS tier
)
SELECT
    level,
    points AS threshold,
    reached AS referrers_reached,
    reached * credits AS credits_owed,
    near AS referrers_near,
    near * credits AS credits_near
FROM counted
