-- The stretches of two or more consecutive failures of a step.
WITH steps AS (
    SELECT DISTINCT node_name, started_at, run_id, seq, status IN ('error', 'fail') AS failed
    FROM run_results
    JOIN runs USING (run_id)
    WHERE status IN ('error', 'fail', 'success', 'pass', 'warn')
),
placed AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) FILTER (failed) OVER in_order AS failures_so_far,
        lead(started_at) OVER in_order AS next_start
    FROM steps
    WINDOW in_order AS (PARTITION BY node_name ORDER BY started_at, run_id, seq)
)
SELECT
    node_name,
    first(run_id ORDER BY place) AS first_run_id,
    first(seq ORDER BY place) AS first_seq,
    count(*) AS failures,
    min(started_at) AS first_failed_at,
    max(started_at) AS last_failed_at,
    last(next_start ORDER BY place) AS recovered_at
FROM placed
WHERE failed
GROUP BY node_name, place - failures_so_far
HAVING failures > 1
