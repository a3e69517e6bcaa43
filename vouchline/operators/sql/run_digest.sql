-- The errors and warnings of each run with steps; null if it has none.
SELECT
    run_id,
    string_agg(node_name || ': ' || ifnull(message, 'None') || chr(10), '' ORDER BY seq)
        FILTER (status IN ('error', 'fail', 'warn')) AS digest
FROM (SELECT DISTINCT * FROM run_results)
GROUP BY run_id
