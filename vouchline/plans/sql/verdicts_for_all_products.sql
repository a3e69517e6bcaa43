-- The verdicts if every listed plan were a subscription.
WITH dim_products AS (
    SELECT * REPLACE ('subscription' AS subscription_type) FROM dim_products
)
SELECT * EXCLUDE (dt, customer_id, subscription_created) FROM {classified_trials}
