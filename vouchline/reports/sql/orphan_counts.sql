-- The rows of each link between billing tables that refer to nothing.
WITH links AS (
    SELECT unnest(
        ['history_customer', 'history_item', 'item_history', 'item_product', 'invoice_history']
    ) AS link
),
pointers (link, target, found) AS (
    SELECT 'history_customer', customer_id, customer_id IN (SELECT id FROM billing_customer)
    FROM subscription_history
    UNION ALL
    SELECT 'history_item', id, id IN (SELECT subscription_id FROM subscription_item)
    FROM subscription_history
    UNION ALL
    SELECT 'item_history', subscription_id, subscription_id IN (SELECT id FROM subscription_history)
    FROM subscription_item
    UNION ALL
    SELECT 'item_product', plan_id, plan_id IN (SELECT product FROM dim_products)
    FROM subscription_item
    UNION ALL
    SELECT
        'invoice_history', subscription_id, subscription_id IN (SELECT id FROM subscription_history)
    FROM invoice
)
SELECT
    link,
    count(pointers.link) AS row_count,
    count(pointers.link) - count(target) AS null_rows,
    count(target) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT target) FILTER (found IS NOT TRUE) AS orphan_keys
FROM links
LEFT JOIN pointers USING (link)
GROUP BY link
