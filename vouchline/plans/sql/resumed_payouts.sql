-- The backlog in two deliveries: the rows from before November 2025, and the rest.
SELECT
    if(row_load_date_time < '2025-11-01 00:00:00Z', 1, 2) AS delivery,
    referrer_id AS affiliate_code,
    sum(ifnull(credits, 0) * 100)::BIGINT AS credits,
    sum(ifnull(points, 0))::BIGINT AS points,
    max(points_agg_new) AS cumulative_points,
    count(*) AS acknowledged_rows
FROM {pending_rows}
GROUP BY ALL
