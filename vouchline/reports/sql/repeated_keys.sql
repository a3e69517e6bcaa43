-- The keys that occur more than once in the input tables.
SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'tracking_orders' AS table_name, id::VARCHAR AS key_value FROM tracking_orders
    UNION ALL SELECT 'billing_customer', id FROM billing_customer
    UNION ALL SELECT 'subscription_item', id FROM subscription_item
    UNION ALL SELECT 'invoice', id FROM invoice
    UNION ALL SELECT 'dim_products', product FROM dim_products
    UNION ALL SELECT 'reward_ledger', pk FROM reward_ledger
    UNION ALL SELECT 'reward_ledger_applied', pk FROM reward_ledger_applied
)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING copies > 1
