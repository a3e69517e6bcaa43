-- The first award at which each referrer's running points reach each tier.
WITH running AS (
    SELECT
        referrer_id,
        id_tracking_order,
        ifnull(first_paid, dt) AS reached_at,
        (sum(points) OVER in_order)::BIGINT AS running_points,
        row_number() OVER in_order AS awards_needed
    FROM {awards}
    WINDOW in_order AS (
        PARTITION BY referrer_id ORDER BY ifnull(first_paid, dt) NULLS FIRST, id_tracking_order
    )
)
SELECT DISTINCT ON (referrer_id, level)
    referrer_id, level, id_tracking_order, reached_at, running_points, awards_needed
FROM running
JOIN dim_credit ON points <= running_points
ORDER BY awards_needed
