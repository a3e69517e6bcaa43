-- The version of each subscription that arrived last.
SELECT DISTINCT ON (id) *
FROM subscription_history
ORDER BY
    synced_at DESC,
    canceled_at DESC NULLS LAST,
    cancel_at DESC NULLS LAST,
    created DESC NULLS LAST,
    customer_id DESC NULLS LAST
