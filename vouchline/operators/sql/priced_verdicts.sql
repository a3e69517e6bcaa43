-- The verdicts with the points that they earn, null if none.
SELECT verdict.*, if(is_good_referral = 1, points, NULL) AS points
FROM {verdicts} AS verdict
LEFT JOIN dim_points USING (sub_category)
