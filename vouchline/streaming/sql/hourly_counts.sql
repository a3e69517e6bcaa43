-- The trial funnel's orders, referred orders and referrers in each hour.
SELECT
    date_trunc('hour', dt) AS hour_start,
    count(*) AS order_count,
    count(referrer_id) AS referred,
    count(DISTINCT referrer_id) AS referrers
FROM {read_orders}
WHERE funnel_id = '100' AND dt IS NOT NULL
GROUP BY hour_start
