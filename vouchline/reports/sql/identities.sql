-- Each email with the smallest email, and the number of emails, that it is connected to.
WITH orders AS (FROM {read_orders} WHERE email <> ''),
accounts AS (
    SELECT id AS customer_id, lower(trim(email, ' ')) AS billed FROM billing_customer
    WHERE billed <> ''
),
links AS (
    SELECT email AS one, billed AS other
    FROM orders
    JOIN subscription_history ON id = subscription_id
    JOIN accounts USING (customer_id)
    UNION SELECT email, email FROM orders
    UNION SELECT billed, billed FROM accounts
)
SELECT
    node AS email,
    component AS identity_email,
    count(*) OVER (PARTITION BY component) AS identity_size
FROM {components}
