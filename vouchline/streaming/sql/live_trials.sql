-- The trials that the order stream must arrive at.
SELECT id_tracking_order, email, dt, subscription_id, referrer_id FROM {trials}
