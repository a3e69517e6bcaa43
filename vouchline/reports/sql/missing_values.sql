-- The nulls in the columns that link the source tables.
WITH counts (table_name, row_count, filled) AS (
    SELECT
        'tracking_orders',
        count(*),
        MAP {'id': count(id), 'email': count(email), 'dt': count(dt)}
    FROM tracking_orders
    UNION ALL
    SELECT 'billing_customer', count(*), MAP {'id': count(id), 'email': count(email)}
    FROM billing_customer
    UNION ALL
    SELECT
        'subscription_history',
        count(*),
        MAP {'id': count(id), 'customer_id': count(customer_id), 'created': count(created)}
    FROM subscription_history
    UNION ALL
    SELECT
        'subscription_item',
        count(*),
        MAP {'subscription_id': count(subscription_id), 'plan_id': count(plan_id)}
    FROM subscription_item
    UNION ALL
    SELECT 'invoice', count(*), MAP {'subscription_id': count(subscription_id)} FROM invoice
    UNION ALL
    SELECT 'dim_products', count(*), MAP {'product': count(product)} FROM dim_products
)
SELECT
    table_name,
    checked.key AS column_name,
    row_count,
    row_count - checked.value AS null_rows,
    if(null_rows = 0, 'pass', 'fail') AS status
FROM (SELECT *, unnest(map_entries(filled)) AS checked FROM counts)
