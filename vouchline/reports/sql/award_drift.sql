-- The stored awards that today's verdicts would not give.
WITH awards AS (SELECT *, count(*) OVER (PARTITION BY email) AS same_email FROM {stored_awards})
SELECT
    id_tracking_order,
    awards.referrer_id,
    CASE
        WHEN is_good_referral IS NULL THEN 'displaced'
        WHEN is_good_referral = 0 THEN 'now_rejected'
        WHEN ifnull(today.points, 0) <> awards.points THEN 'points_changed'
    END AS cause,
    awards.points AS stored_points,
    ifnull(today.points, 0) AS current_points,
    same_email AS awards_for_email
FROM awards
LEFT JOIN {priced_verdicts} AS today USING (id_tracking_order)
WHERE cause IS NOT NULL
