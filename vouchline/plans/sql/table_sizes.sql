-- The rows and referrers of each table after a first build, whose keys are all sound.
WITH verdicts AS {priced_verdicts},
contents AS (
    SELECT unnest(['trials', 'verdicts']) AS table_name, referrer_id FROM verdicts
    UNION ALL SELECT DISTINCT 'referrers', referrer_id FROM verdicts
    UNION ALL SELECT 'referrals', referrer_id FROM verdicts WHERE points IS NOT NULL
    UNION ALL SELECT 'ledger', referrer_id FROM {opening_ledger}
    UNION ALL
    SELECT 'credits', referrer_id FROM {referrer_totals} JOIN dim_credit ON points <= total_points
)
SELECT
    table_name,
    count(referrer_id) AS row_count,
    count(DISTINCT referrer_id) AS referrers,
    0::BIGINT AS null_keys,
    0::BIGINT AS repeated_keys
FROM unnest(['trials', 'verdicts', 'referrers', 'referrals', 'credits', 'ledger']) AS t (table_name)
LEFT JOIN contents USING (table_name)
GROUP BY table_name
