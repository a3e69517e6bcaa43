-- The paid invoices of each referrer's matched subscriptions, and the points that they earned.
WITH invoices AS (
    SELECT referrer_id, id, ifnull(subtotal, 0) AS amount, max(is_good_referral) AS is_good
    FROM {verdicts}
    LEFT JOIN invoice ON invoice.subscription_id = billing_subscription_id AND status = 'paid'
    GROUP BY ALL
)
SELECT
    referrer_id,
    count(id) AS paid_invoices,
    sum(amount)::DECIMAL(38, 2) AS revenue,
    sum(amount * is_good)::DECIMAL(38, 2) AS good_revenue,
    ifnull(total_points, 0) AS points,
    good_revenue::DOUBLE / nullif(total_points, 0) AS revenue_per_point
FROM invoices
LEFT JOIN {referrer_totals} USING (referrer_id)
GROUP BY referrer_id, total_points
