-- Each referrer's stored totals beside the ledger's, and the tiers that are missing or unearned.
WITH everyone AS (
    SELECT referrer_id AS id FROM reward_referrers
    UNION SELECT referrer_id FROM reward_awards
    UNION SELECT referrer_id FROM reward_credits
    UNION SELECT referrer_id FROM reward_ledger
),
awarded AS (SELECT referrer_id AS id, sum(points)::BIGINT AS total FROM reward_awards GROUP BY ALL),
latest AS (
    SELECT DISTINCT ON (referrer_id) referrer_id AS id, points_agg_new, credits_agg_new
    FROM reward_ledger
    ORDER BY row_load_date_time DESC, pk
)
SELECT
    *,
    registered AND stored_points = ledger_points AND stored_credits = ledger_credits
        AND missing_tiers = 0 AND unearned_tiers = 0 AS consistent
FROM (
    SELECT
        id AS referrer_id,
        id IN (SELECT referrer_id FROM reward_referrers) AS registered,
        ifnull(total, 0) AS stored_points,
        (SELECT ifnull(sum(credits), 0)::BIGINT FROM reward_credits WHERE referrer_id = id)
            AS stored_credits,
        ifnull(points_agg_new, 0) AS ledger_points,
        ifnull(credits_agg_new, 0) AS ledger_credits,
        (
            SELECT count(*) FROM dim_credit
            WHERE points <= total
                AND level NOT IN (SELECT level FROM reward_credits WHERE referrer_id = id)
        ) AS missing_tiers,
        (SELECT count(*) FROM reward_credits WHERE referrer_id = id AND points > ifnull(total, 0))
            AS unearned_tiers
    FROM everyone
    LEFT JOIN awarded USING (id)
    LEFT JOIN latest USING (id)
)
