-- The ledger that follows from the stamped awards in made_awards, which the caller provides.
WITH point_totals AS (
    SELECT
        referrer_id,
        row_load_date_time,
        sum(sum(points)) OVER (PARTITION BY referrer_id ORDER BY row_load_date_time) AS total
    FROM made_awards
    GROUP BY referrer_id, row_load_date_time
),
totals AS (
    SELECT
        * EXCLUDE (total),
        total::BIGINT AS points_agg_new,
        (SELECT sum(credits) FROM dim_credit WHERE points <= total)::BIGINT AS credits_agg_new
    FROM point_totals
),
changes AS (
    SELECT
        *,
        lag(points_agg_new) OVER by_run AS points_agg_old,
        lag(credits_agg_new) OVER by_run AS credits_agg_old,
        points_agg_new - ifnull(points_agg_old, 0) AS points,
        credits_agg_new - ifnull(credits_agg_old, 0) AS credits
    FROM totals
    WINDOW by_run AS (PARTITION BY referrer_id ORDER BY row_load_date_time)
)
SELECT * FROM changes WHERE greatest(points, credits) > 0
