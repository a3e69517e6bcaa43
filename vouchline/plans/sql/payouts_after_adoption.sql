-- What the first run after a takeover delivers, and what it added for each of those referrers.
WITH registered AS (SELECT referrer_id FROM reward_referrers UNION SELECT referrer_id FROM {trials}),
added_awards AS (FROM {awards} ANTI JOIN reward_awards USING (id_tracking_order)),
point_totals AS (
    SELECT referrer_id, sum(points) AS total_points
    FROM (FROM reward_awards UNION ALL BY NAME FROM added_awards)
    GROUP BY ALL
),
added_tiers AS (
    SELECT referrer_id, credits
    FROM registered
    JOIN point_totals USING (referrer_id)
    JOIN dim_credit ON points <= total_points
    WHERE md5(referrer_id || '-' || level) NOT IN (SELECT pk FROM reward_credits)
),
credit_totals AS (
    SELECT referrer_id, sum(credits) AS total_credits
    FROM (FROM reward_credits UNION ALL BY NAME FROM added_tiers)
    GROUP BY ALL
),
latest AS (SELECT DISTINCT ON (referrer_id) * FROM reward_ledger ORDER BY row_load_date_time DESC, pk),
changes AS (
    SELECT
        referrer_id,
        total_credits - ifnull(credits_agg_new, 0) AS credits,
        total_points - ifnull(points_agg_new, 0) AS points,
        total_points AS points_agg_new
    FROM registered
    LEFT JOIN point_totals USING (referrer_id)
    LEFT JOIN credit_totals USING (referrer_id)
    LEFT JOIN latest USING (referrer_id)
),
records AS (
    SELECT
        referrer_id AS affiliate_code,
        sum(ifnull(credits, 0) * 100)::BIGINT AS credits,
        sum(ifnull(points, 0))::BIGINT AS points,
        max(points_agg_new)::BIGINT AS cumulative_points,
        count(*) AS acknowledged_rows
    FROM (FROM {pending_rows} UNION ALL BY NAME FROM changes WHERE credits > 0 OR points > 0)
    GROUP BY referrer_id
)
SELECT
    * EXCLUDE (acknowledged_rows),
    (SELECT count(*) FROM added_awards WHERE referrer_id = affiliate_code) AS new_awards,
    (SELECT count(*) FROM added_tiers WHERE referrer_id = affiliate_code) AS new_tiers,
    acknowledged_rows
FROM records
