-- What two uninterrupted yearly runs store, but with the second ledger written an hour later.
WITH awarded AS (
    SELECT referrer_id, count(*) AS awards, sum(points) AS points FROM {stored_awards} GROUP BY ALL
),
credited AS (
    SELECT referrer_id, count(*) AS tiers, sum(credits) AS credits
    FROM {stored_credits}
    GROUP BY ALL
),
entered AS (
    SELECT
        referrer_id,
        count(*) AS ledger_rows,
        sum(points) AS ledger_points,
        sum(credits) AS ledger_credits,
        max(row_load_date_time) AS latest
    FROM {yearly_ledger}
    GROUP BY ALL
)
SELECT
    referrer_id,
    ifnull(COLUMNS('^(awards|points|tiers|credits|ledger_.*)$'), 0)::BIGINT AS "\0",
    if(year(latest) = 2026, latest + INTERVAL 1 HOUR, latest) AS last_ledger_time
FROM {stored_referrers}
LEFT JOIN awarded USING (referrer_id)
LEFT JOIN credited USING (referrer_id)
LEFT JOIN entered USING (referrer_id)
