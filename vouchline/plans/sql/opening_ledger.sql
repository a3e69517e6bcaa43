-- The ledger that a first run opens.
SELECT
    md5(referrer_id || '-2026-01-01 05:00:00.000000') AS pk,
    referrer_id,
    total_credits AS credits_agg_new,
    0::BIGINT AS credits_agg_old,
    total_credits AS credits,
    total_points AS points_agg_new,
    0::BIGINT AS points_agg_old,
    total_points AS points,
    TIMESTAMPTZ '2026-01-01 05:00:00Z' AS row_load_date_time
FROM {referrer_totals}
WHERE greatest(total_points, total_credits) > 0
