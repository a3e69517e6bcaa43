-- The priced verdicts as the run at the start of 2025 saw them.
WITH cutoff AS (SELECT TIMESTAMPTZ '2025-01-01 05:00:00Z'),
tracking_orders AS (FROM tracking_orders WHERE synced_at < (FROM cutoff)),
subscription_history AS (FROM subscription_history WHERE synced_at < (FROM cutoff)),
subscription_item AS (FROM subscription_item WHERE synced_at < (FROM cutoff)),
billing_customer AS (FROM billing_customer WHERE synced_at < (FROM cutoff)),
invoice AS (FROM invoice WHERE synced_at < (FROM cutoff))
SELECT * FROM {priced_verdicts}
