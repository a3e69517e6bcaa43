-- The trial funnel's orders that name a referrer.
SELECT * EXCLUDE (funnel_id, tag)
FROM {read_orders}
WHERE funnel_id = '100' AND referrer_id IS NOT NULL
