-- What the ledger stream must deliver for each referrer, in however many requests.
SELECT payout.*, count(*) AS acknowledged_rows
FROM {pending_payouts} AS payout
JOIN {pending_rows} ON referrer_id = affiliate_code
GROUP BY ALL
