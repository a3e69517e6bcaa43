-- Each referrer's latest balance against their delivered and pending changes.
WITH entries AS (
    SELECT
        pk,
        referrer_id,
        row_load_date_time AS written,
        pk IN (SELECT pk FROM reward_ledger_applied) AS delivered,
        ifnull(COLUMNS('^(points|credits).*'), 0) AS "\0"
    FROM reward_ledger
)
SELECT
    referrer_id,
    first(points_agg_new ORDER BY written DESC, pk) AS balance_points,
    first(credits_agg_new ORDER BY written DESC, pk) AS balance_credits,
    sum(if(delivered, points, 0))::BIGINT AS delivered_points,
    sum(if(delivered, credits, 0))::BIGINT AS delivered_credits,
    sum(if(delivered, 0, points))::BIGINT AS pending_points,
    sum(if(delivered, 0, credits))::BIGINT AS pending_credits,
    delivered_points + pending_points - balance_points AS points_difference,
    delivered_credits + pending_credits - balance_credits AS credits_difference
FROM entries
GROUP BY referrer_id
