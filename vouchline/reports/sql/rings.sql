-- Each referrer who shares an email, with the ring that such emails tie them into.
WITH claims AS (
    SELECT email, referrer_id
    FROM {referred_orders}
    WHERE email <> ''
    GROUP BY email, referrer_id
    QUALIFY count(*) OVER (PARTITION BY email) BETWEEN 2 AND 10
),
links AS (
    SELECT claims.referrer_id AS one, rival.referrer_id AS other
    FROM claims
    JOIN claims AS rival USING (email)
)
SELECT DISTINCT
    referrer_id,
    component AS ring_id,
    count(DISTINCT referrer_id) OVER (PARTITION BY component) AS ring_size,
    count(DISTINCT email) OVER (PARTITION BY component) AS ring_emails
FROM claims
JOIN {components} ON node = referrer_id
