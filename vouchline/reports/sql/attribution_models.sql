-- Each referrer's emails under first-touch, last-touch and evenly shared attribution.
WITH emails AS (
    SELECT list(referrer_id ORDER BY dt NULLS FIRST, id_tracking_order) AS touches
    FROM {referred_orders}
    GROUP BY email
)
SELECT
    referrer_id,
    count(*) AS emails,
    count(*) FILTER (claimants > 1) AS contested,
    count(*) FILTER (first_referrer = referrer_id) AS first_touch,
    count(*) FILTER (last_referrer = referrer_id) AS last_touch,
    sum(1 / claimants) AS even_share
FROM (
    SELECT
        unnest(list_distinct(touches)) AS referrer_id,
        list_unique(touches) AS claimants,
        touches[1] AS first_referrer,
        touches[-1] AS last_referrer
    FROM emails
)
GROUP BY referrer_id
