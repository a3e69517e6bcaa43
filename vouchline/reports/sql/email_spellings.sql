-- Each normalized email's raw spellings, distinct orders and billing accounts.
SELECT
    lower(trim(spelling, ' ')) AS email,
    count(DISTINCT spelling) AS spellings,
    count(DISTINCT order_id) AS order_count,
    count(customer_id) AS customer_count
FROM (
    SELECT email AS spelling, id AS order_id FROM tracking_orders
    UNION ALL BY NAME
    SELECT email AS spelling, id AS customer_id FROM billing_customer
)
WHERE spelling IS NOT NULL
GROUP BY ALL
