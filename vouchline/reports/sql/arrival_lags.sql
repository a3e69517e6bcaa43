-- How late each table's records reached the warehouse, by the month in which they happened.
WITH events (table_name, id, happened, synced_at) AS (
    SELECT 'tracking_orders', id::VARCHAR, timezone('UTC', dt + INTERVAL 7 HOUR), synced_at
    FROM tracking_orders
    UNION ALL SELECT 'subscription_history', id, created, synced_at FROM subscription_history
    UNION ALL SELECT 'subscription_item', id, created, synced_at FROM subscription_item
),
records AS (
    SELECT
        table_name,
        strftime(min(happened), '%Y-%m') AS event_month,
        floor((epoch_us(min(synced_at)) - epoch_us(min(happened))) / 1000000)::BIGINT AS seconds
    FROM events
    GROUP BY table_name, id
)
SELECT
    table_name,
    event_month,
    count(*) AS record_count,
    count(*) FILTER (seconds > 86400) AS over_1_day,
    count(*) FILTER (seconds > 2592000) AS over_30_days,
    list(seconds ORDER BY seconds)[(record_count + 1) // 2] AS median_lag_seconds,
    max(seconds) AS max_lag_seconds
FROM records
WHERE event_month IS NOT NULL
GROUP BY table_name, event_month
