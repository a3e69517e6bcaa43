-- The trials in the third and fourth quarter of 2025 of each referrer known before the fourth.
SELECT
    referrer_id,
    count(*) FILTER (year(dt) = 2025 AND quarter(dt) = 3) AS baseline,
    count(*) FILTER (year(dt) = 2025 AND quarter(dt) = 4) AS actual
FROM {trials}
GROUP BY referrer_id
HAVING min(dt) < '2025-10-01 00:00:00Z'
