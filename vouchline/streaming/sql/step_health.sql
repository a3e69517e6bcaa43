-- Each step's outcomes and billed bytes by month.
SELECT
    ifnull(strftime(started_at, '%Y-%m'), 'unknown') AS run_month,
    node_name,
    count(*) AS step_count,
    count(*) FILTER (status IN ('error', 'fail')) AS num_error,
    count(*) FILTER (status = 'warn') AS num_warn,
    count(*) FILTER (status = 'skipped') AS num_skip,
    sum(ifnull(bytes_billed, 0))::BIGINT AS bytes_billed
FROM (SELECT DISTINCT * FROM run_results)
LEFT JOIN runs USING (run_id)
GROUP BY run_month, node_name
