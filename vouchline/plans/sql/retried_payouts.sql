-- The records of two refused attempts on a growing backlog, and of the one that is accepted.
SELECT 1 AS attempt, 500 AS status_code, * FROM {payouts_before_november}
UNION ALL (
    WITH reward_ledger AS (FROM reward_ledger WHERE row_load_date_time < '2025-12-01 00:00:00Z')
    SELECT 2, 201, * FROM {pending_payouts}
)
UNION ALL
SELECT 3, 200, * FROM {pending_payouts}
