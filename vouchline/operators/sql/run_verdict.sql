-- Each run's problem digest, and whether it alerts or blocks delivery.
SELECT
    run_id,
    digest,
    succeeded AND digest IS NOT NULL AS alert,
    (succeeded AND digests.run_id IS NULL) OR (NOT succeeded AND digest IS NOT NULL) AS raises,
    NOT succeeded AND digest IS NULL AS silent_failure,
    raises OR silent_failure AS blocks_delivery
FROM (SELECT run_id, success IS TRUE AS succeeded FROM runs)
LEFT JOIN {run_digest} AS digests USING (run_id)
