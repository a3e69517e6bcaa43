-- The pending ledger rows by their age at the start of 2026.
SELECT
    CASE
        WHEN age > 90 THEN 'over_90'
        WHEN age > 30 THEN '31_to_90'
        WHEN age > 7 THEN '8_to_30'
        ELSE 'up_to_7'
    END AS age_band,
    count(*) AS ledger_rows,
    count(DISTINCT referrer_id) AS referrers,
    sum(ifnull(credits, 0) * 100)::BIGINT AS credits,
    sum(ifnull(points, 0))::BIGINT AS points,
    min(row_load_date_time) AS oldest
FROM (SELECT *, DATE '2026-01-01' - row_load_date_time::DATE AS age FROM {pending_rows})
GROUP BY age_band
