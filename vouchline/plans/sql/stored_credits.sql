-- Each tier with the first of the yearly runs after which a referrer had reached it.
SELECT
    md5(referrer_id || '-' || level) AS pk,
    referrer_id,
    level,
    tier.points,
    tier.credits,
    min(row_load_date_time) AS row_load_date_time
FROM {yearly_ledger}
JOIN dim_credit AS tier ON tier.points <= points_agg_new
GROUP BY ALL
