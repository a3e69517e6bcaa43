-- The ledger rows that were never acknowledged.
SELECT * FROM reward_ledger ANTI JOIN reward_ledger_applied USING (pk)
