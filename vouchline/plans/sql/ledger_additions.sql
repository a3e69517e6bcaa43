-- The rows that a run appends to the ledger among the sources.
WITH latest AS (
    SELECT DISTINCT ON (referrer_id)
        referrer_id, credits_agg_new AS last_credits, points_agg_new AS last_points
    FROM reward_ledger
    ORDER BY row_load_date_time DESC, pk
)
SELECT
    md5(referrer_id || '-2026-01-01 05:00:00.000000') AS pk,
    referrer_id,
    total_credits AS credits_agg_new,
    last_credits AS credits_agg_old,
    total_credits - ifnull(last_credits, 0) AS credits,
    total_points AS points_agg_new,
    last_points AS points_agg_old,
    total_points - ifnull(last_points, 0) AS points,
    TIMESTAMPTZ '2026-01-01 05:00:00Z' AS row_load_date_time
FROM {referrer_totals}
LEFT JOIN latest USING (referrer_id)
WHERE greatest(points, credits) > 0
