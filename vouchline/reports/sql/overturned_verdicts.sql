-- The emails whose trial or verdict has changed since the start of 2025.
SELECT
    before.id_tracking_order AS old_order,
    after.id_tracking_order AS new_order,
    before.email,
    before.referrer_id AS old_referrer,
    after.referrer_id AS new_referrer,
    ifnull(before.rejection_reason, 'good') AS old_verdict,
    ifnull(after.rejection_reason, 'good') AS new_verdict,
    if(old_order = new_order, 'verdict_changed', 'displaced') AS change_type
FROM {earlier_verdicts} AS before
JOIN {verdicts} AS after ON before.email IS NOT DISTINCT FROM after.email
WHERE old_order <> new_order OR old_verdict <> new_verdict
