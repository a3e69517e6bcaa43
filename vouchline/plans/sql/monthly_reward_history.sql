-- The ledger of 24 monthly runs, each of which judges all trials anew on what it sees.
WITH run_times AS (
    SELECT
        TIMESTAMPTZ '2024-02-01 05:00:00Z' + to_months(run::INT) AS row_load_date_time,
        if(run = 23, 'infinity', row_load_date_time) AS cutoff
    FROM range(24) AS numbers (run)
),
made_awards AS (
    SELECT DISTINCT ON (id_tracking_order) referrer_id, points, row_load_date_time
    FROM run_times, LATERAL (
        WITH tracking_orders AS (FROM tracking_orders WHERE synced_at < cutoff),
        subscription_history AS (FROM subscription_history WHERE synced_at < cutoff),
        subscription_item AS (FROM subscription_item WHERE synced_at < cutoff),
        billing_customer AS (FROM billing_customer WHERE synced_at < cutoff),
        invoice AS (FROM invoice WHERE synced_at < cutoff)
        SELECT * FROM {awards}
    )
    ORDER BY row_load_date_time
)
SELECT referrer_id, row_load_date_time, points_agg_new, points, credits_agg_new, credits
FROM {ledger_of_awards}
