-- The trials that only an earlier subscription under another email of their identity would block.
WITH identities AS {identities},
memberships AS (FROM {subscriptions} JOIN identities USING (email))
SELECT id_tracking_order, referrer_id, email, identity_email, rejection_reason, points
FROM {priced_verdicts}
JOIN identities USING (email)
WHERE NOT is_blocked AND EXISTS (
    FROM memberships
    WHERE identity_email = identities.identity_email
        AND created::DATE < dt::DATE
        AND ref_date::DATE - INTERVAL 6 MONTH < dt::DATE
)
