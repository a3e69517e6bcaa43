-- The verdicts that the three streams must arrive at.
SELECT * EXCLUDE (dt, customer_id, subscription_created, product) FROM {classified_trials}
