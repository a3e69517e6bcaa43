-- The trials whose verdict would differ if only current subscription versions counted.
WITH if_current AS (
    WITH subscription_history AS {current_versions}
    SELECT id_tracking_order, ifnull(rejection_reason, 'good') AS verdict_if_current FROM {verdicts}
)
SELECT
    id_tracking_order, referrer_id, ifnull(rejection_reason, 'good') AS verdict, verdict_if_current
FROM {verdicts}
JOIN if_current USING (id_tracking_order)
WHERE verdict <> verdict_if_current
