-- The codes with several spellings, and their credits apart and merged.
WITH codes AS (
    SELECT
        upper(trim(referrer_id, ' ')) AS code,
        count(*) AS spellings,
        sum(points)::BIGINT AS points,
        sum(credits)::BIGINT AS credits
    FROM {scorecard}
    GROUP BY code
    HAVING spellings > 1
)
SELECT
    *,
    (SELECT ifnull(sum(credits), 0)::BIGINT FROM dim_credit WHERE points <= codes.points)
        AS merged_credits
FROM codes
