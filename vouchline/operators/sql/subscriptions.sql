-- Every version of a subscription with items, with its latest plan and its customer's email.
WITH plans AS (
    SELECT DISTINCT ON (subscription_id) subscription_id AS id, plan_id AS product
    FROM subscription_item
    ORDER BY created DESC NULLS LAST, plan_id NULLS FIRST
),
accounts AS (
    SELECT id AS customer_id, lower(trim(email, ' ')) AS email FROM billing_customer
),
eligible AS (
    SELECT * FROM dim_products WHERE subscription_type = 'subscription'
)
SELECT
    id AS billing_subscription_id,
    created,
    ifnull(cancel_at, canceled_at) AS cancel_date,
    ifnull(cancel_date, TIMESTAMPTZ '9000-12-31 00:00:00Z') AS ref_date,
    customer_id,
    email,
    md5(concat_ws(
        '-',
        coalesce(email, '_dbt_utils_surrogate_key_null_'),
        coalesce(strftime(created, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')
    )) AS uq_email_created,
    product,
    sub_category,
    subscription_type IS NOT NULL AS is_good_subscription
FROM subscription_history
JOIN plans USING (id)
LEFT JOIN accounts USING (customer_id)
LEFT JOIN eligible USING (product)
