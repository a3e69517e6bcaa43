-- The awards that the invoice stream must arrive at. Which invoice earns each is left open.
SELECT id_tracking_order, referrer_id, billing_subscription_id, sub_category, points FROM {awards}
