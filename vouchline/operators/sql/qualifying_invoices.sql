-- The paid invoices that are more than a token charge.
SELECT id, subscription_id AS billing_subscription_id, due_date
FROM invoice
WHERE status = 'paid' AND subtotal > 40
