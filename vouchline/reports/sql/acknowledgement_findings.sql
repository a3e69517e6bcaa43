-- The ledger keys that are unknown, were delivered twice or late, or were passed over.
WITH keys AS (
    SELECT
        pk,
        referrer_id,
        count(DISTINCT applied.row_load_date_time) AS deliveries,
        min(applied.row_load_date_time) AS first_delivered,
        credits,
        points,
        reward_ledger.row_load_date_time AS written
    FROM reward_ledger
    FULL JOIN reward_ledger_applied AS applied USING (pk)
    GROUP BY ALL
)
SELECT
    pk,
    CASE
        WHEN written IS NULL THEN 'unknown_row'
        WHEN deliveries > 1 THEN 'sent_twice'
        WHEN deliveries = 0 AND written < youngest_delivered THEN 'passed_over'
        WHEN first_delivered > written + INTERVAL 24 HOUR THEN 'late'
    END AS finding,
    keys.* EXCLUDE (pk, written)
FROM keys, (SELECT max(written) AS youngest_delivered FROM keys WHERE deliveries > 0)
WHERE finding IS NOT NULL
