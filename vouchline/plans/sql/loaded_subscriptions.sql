-- Each subscription's current version, with the first and last of two loads that mention it.
WITH loads AS (
    SELECT id, if(synced_at < '2025-01-01 05:00:00Z', 1, 2) AS number FROM subscription_history
)
SELECT latest.*, min(number) AS first_load, max(number) AS last_load
FROM {current_versions} AS latest
JOIN loads USING (id)
GROUP BY ALL
