-- Each award as the first of the yearly runs that could make it saw it.
SELECT DISTINCT ON (id_tracking_order)
    id_tracking_order, email, dt, referrer_id, billing_subscription_id,
    product, sub_category, first_paid, points, row_load_date_time
FROM {yearly_verdicts}
WHERE points IS NOT NULL
ORDER BY row_load_date_time
