-- Each referrer's changes and closing balances, from their first month to the ledger's last.
WITH entries AS (
    SELECT *, date_trunc('month', row_load_date_time) AS entered FROM reward_ledger
),
months AS (
    SELECT unnest(generate_series(min(entered), max(entered), INTERVAL 1 MONTH)) AS stated
    FROM entries
)
SELECT
    referrer_id,
    strftime(stated, '%Y-%m') AS statement_month,
    count(*) FILTER (entered = stated) AS entries,
    ifnull(sum(points) FILTER (entered = stated), 0)::BIGINT AS points_added,
    ifnull(sum(credits) FILTER (entered = stated), 0)::BIGINT AS credits_added,
    first(ifnull(points_agg_new, 0) ORDER BY row_load_date_time DESC, pk) AS closing_points,
    first(ifnull(credits_agg_new, 0) ORDER BY row_load_date_time DESC, pk) AS closing_credits
FROM entries
JOIN months ON entered <= stated
GROUP BY referrer_id, stated
