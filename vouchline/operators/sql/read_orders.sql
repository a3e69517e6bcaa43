-- Every distinct order with its normalized email, UTC time and what its payload says.
SELECT
    id AS id_tracking_order,
    funnel_id,
    lower(trim(email, ' ')) AS email,
    email AS email_orig,
    timezone('UTC', dt + INTERVAL 7 HOUR) AS dt,
    json,
    tag,
    replace(payload ->> '$.purchase.subscription_id', '"', '') AS subscription_id,
    if(tag LIKE '%affiliate_id%', nullif(split_part(tag, '"', 4), ''), NULL) AS referrer_id
FROM (
    SELECT DISTINCT
        *,
        if(json_valid(json), json, NULL) AS payload,
        payload ->> '$.purchase.contact.cart_affiliate_id' AS tag
    FROM tracking_orders
)
