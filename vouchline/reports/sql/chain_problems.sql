-- The ledger rows that do not add up or do not follow from the row before.
WITH entries AS (
    SELECT pk, referrer_id, row_load_date_time, ifnull(COLUMNS('^(points|credits).*'), 0) AS "\0"
    FROM reward_ledger
),
chained AS (
    SELECT
        *,
        [points_agg_old, points_agg_new, credits_agg_old, credits_agg_new] AS totals,
        lag(totals) OVER in_order AS previous_totals,
        lag(pk) OVER in_order AS previous_pk,
        points_agg_old - lag(points_agg_new, 1, 0) OVER in_order AS points_gap,
        credits_agg_old - lag(credits_agg_new, 1, 0) OVER in_order AS credits_gap
    FROM entries
    WINDOW in_order AS (PARTITION BY referrer_id ORDER BY row_load_date_time, pk)
)
SELECT
    pk,
    referrer_id,
    previous_pk,
    CASE
        WHEN points <> points_agg_new - points_agg_old THEN 'bad_change'
        WHEN credits <> credits_agg_new - credits_agg_old THEN 'bad_change'
        WHEN totals = previous_totals THEN 'written_twice'
        WHEN points_gap <> 0 OR credits_gap <> 0 THEN 'broken_chain'
        WHEN points < 0 OR credits < 0 THEN 'total_fell'
    END AS problem,
    points_gap,
    credits_gap
FROM chained
WHERE problem IS NOT NULL
