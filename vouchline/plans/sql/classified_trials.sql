-- The verdicts without the order's raw details.
SELECT * EXCLUDE (email_orig, uq_email_created, subscription_id, json, is_paid, is_blocked)
FROM {verdicts}
