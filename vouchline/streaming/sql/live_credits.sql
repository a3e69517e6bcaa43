-- The credits that the invoice stream must arrive at.
SELECT md5(referrer_id || '-' || level) AS pk, referrer_id, level, points, credits
FROM {referrer_totals}
JOIN dim_credit ON points <= total_points
