-- The verdicts if each order's tag held nothing but the referrer that it gives by name.
WITH tracking_orders AS (
    SELECT orders.* REPLACE (
        json_object('purchase', json_object('contact', json_object(
            'cart_affiliate_id', '{"affiliate_id":"' || referrer_keyed || '"}'
        )))::VARCHAR AS json
    )
    FROM tracking_orders AS orders
    JOIN {order_payloads} USING (id)
)
SELECT * EXCLUDE (dt, customer_id, subscription_created) FROM {classified_trials}
