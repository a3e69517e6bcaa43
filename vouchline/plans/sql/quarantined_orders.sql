-- The orders with a fault, and the first of their faults.
SELECT
    id_tracking_order AS id,
    CASE
        WHEN json_type(if(json_valid(json), json, '0')) <> 'OBJECT' THEN 'bad_json'
        WHEN funnel_id IS NULL THEN 'no_funnel'
        WHEN dt IS NULL THEN 'no_time'
        WHEN regexp_full_match(email, '[^@]+@[^@]+') IS NOT TRUE THEN 'bad_email'
        WHEN tag LIKE '%affiliate_id%' AND tag NOT LIKE '%"%"%"%' THEN 'unreadable_affiliate'
    END AS reason,
    email_orig AS email,
    funnel_id
FROM {read_orders}
WHERE reason IS NOT NULL
