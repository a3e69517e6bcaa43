-- The pending payouts of the ledger rows that were written before November 2025.
WITH reward_ledger AS (FROM reward_ledger WHERE row_load_date_time < '2025-11-01 00:00:00Z')
SELECT * FROM {pending_payouts}
