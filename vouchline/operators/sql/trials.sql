-- Each email's first referred order.
SELECT DISTINCT ON (email)
    id_tracking_order,
    email,
    email_orig,
    dt,
    md5(concat_ws(
        '-',
        coalesce(email, '_dbt_utils_surrogate_key_null_'),
        coalesce(strftime(dt, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')
    )) AS uq_email_created,
    subscription_id,
    referrer_id,
    json
FROM {referred_orders}
ORDER BY dt NULLS FIRST, id_tracking_order
