-- Why each order did or did not become a trial.
SELECT
    orders.id_tracking_order AS id,
    CASE
        WHEN funnel_id IS DISTINCT FROM '100' THEN 'other_funnel'
        WHEN orders.referrer_id IS NULL THEN 'no_referrer'
        WHEN orders.id_tracking_order = trial.id_tracking_order THEN 'attributed'
        WHEN orders.referrer_id = trial.referrer_id THEN 'repeat_same_referrer'
        ELSE 'lost_to_other_referrer'
    END AS outcome,
    if(funnel_id = '100', orders.referrer_id, NULL) AS referrer_id,
    trial.id_tracking_order AS winning_order,
    trial.referrer_id AS winning_referrer
FROM {read_orders} AS orders
LEFT JOIN {trials} AS trial
    ON trial.email IS NOT DISTINCT FROM orders.email
    AND funnel_id = '100'
    AND orders.referrer_id IS NOT NULL
