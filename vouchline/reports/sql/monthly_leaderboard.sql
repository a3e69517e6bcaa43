-- Each month's ten top earners, with their place in the month before.
WITH ranked AS (
    SELECT
        date_trunc('month', dt) AS first_day,
        row_number() OVER (
            PARTITION BY first_day ORDER BY sum(points) DESC, count(*) DESC, referrer_id
        ) AS place,
        referrer_id,
        count(*) AS awards,
        sum(points)::BIGINT AS points
    FROM {awards}
    WHERE dt IS NOT NULL
    GROUP BY first_day, referrer_id
)
SELECT
    strftime(leader.first_day, '%Y-%m') AS trial_month,
    leader.* EXCLUDE (first_day),
    before.place AS previous_place
FROM ranked AS leader
LEFT JOIN ranked AS before
    ON before.referrer_id = leader.referrer_id
    AND before.first_day = leader.first_day - INTERVAL 1 MONTH
WHERE leader.place <= 10
