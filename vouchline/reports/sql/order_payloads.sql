-- Each order's tag, and its referrer read by position and by name.
WITH orders AS (
    SELECT *, if(json_valid(tag), tag, NULL) -> '$.affiliate_id' AS named FROM {read_orders}
)
SELECT
    id_tracking_order AS id,
    tag,
    subscription_id,
    referrer_id AS referrer_positional,
    CASE
        WHEN json_type(named) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN nullif(named ->> '$', '')
    END AS referrer_keyed,
    referrer_positional IS NOT DISTINCT FROM referrer_keyed AS agree
FROM orders
