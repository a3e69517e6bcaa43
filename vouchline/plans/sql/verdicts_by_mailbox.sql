-- The verdicts if no address had a plus tag.
WITH tracking_orders AS (
    SELECT * REPLACE (regexp_replace(email, '^([^+@]*)\+[^@]*@', '\1@') AS email)
    FROM tracking_orders
),
billing_customer AS (
    SELECT * REPLACE (regexp_replace(email, '^([^+@]*)\+[^@]*@', '\1@') AS email)
    FROM billing_customer
)
SELECT * EXCLUDE (dt, customer_id, subscription_created) FROM {classified_trials}
