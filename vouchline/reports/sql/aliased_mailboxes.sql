-- The mailboxes with several trials, and the points that they drew.
SELECT
    regexp_replace(email, '^([^+@]*)\+[^@]*@', '\1@') AS mailbox,
    count(*) AS trials,
    count(DISTINCT referrer_id) AS referrers,
    count(*) FILTER (is_good_referral = 1) AS good,
    sum(earned)::BIGINT AS points,
    (sum(earned) - first(earned ORDER BY dt NULLS FIRST, id_tracking_order))::BIGINT
        AS excess_points
FROM (SELECT *, ifnull(points, 0) AS earned FROM {priced_verdicts})
WHERE email LIKE '%@%'
GROUP BY mailbox
HAVING trials > 1
