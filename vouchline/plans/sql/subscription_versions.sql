-- The subscription versions, with their end as text.
SELECT * REPLACE (strftime(ref_date, '%Y-%m-%d %H:%M:%S.%f') AS ref_date) FROM {subscriptions}
