-- Each referrer's totals in a rebuild, beside those in the ledger of both yearly runs.
WITH rebuilt AS (
    SELECT DISTINCT referrer_id, true AS registered, total_points, total_credits
    FROM {trials}
    LEFT JOIN {referrer_totals} USING (referrer_id)
),
balances AS (
    SELECT
        referrer_id,
        last(points_agg_new ORDER BY row_load_date_time) AS points,
        last(credits_agg_new ORDER BY row_load_date_time) AS credits,
        count(*) AS entries
    FROM {yearly_ledger}
    GROUP BY referrer_id
)
SELECT
    referrer_id,
    registered IS TRUE AS registered,
    ifnull(total_points, 0) AS rebuilt_points,
    ifnull(total_credits, 0) AS rebuilt_credits,
    ifnull(points, 0) AS ledger_points,
    ifnull(credits, 0) AS ledger_credits,
    ifnull(entries, 0) AS ledger_rows
FROM rebuilt
FULL JOIN balances USING (referrer_id)
