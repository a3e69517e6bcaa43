-- The runs of a referrer's orders, at most ten minutes apart, that involve five emails or more.
WITH spaced AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY referrer_id ORDER BY dt) + INTERVAL 10 MINUTE AS opens
    FROM {referred_orders}
    WHERE dt IS NOT NULL
),
grouped AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY referrer_id ORDER BY dt) AS burst
    FROM spaced
)
SELECT
    referrer_id,
    min(dt) AS burst_start,
    max(dt) AS burst_end,
    count(*) AS order_count,
    count(DISTINCT email) AS emails
FROM grouped
GROUP BY referrer_id, burst
HAVING emails >= 5
