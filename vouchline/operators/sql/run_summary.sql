-- Each run's step outcomes, time, gigabytes billed, errors and warnings.
WITH steps AS (
    SELECT DISTINCT *, concat(node_name, ' - ', message, chr(10)) AS line FROM run_results
)
SELECT
    run_id,
    (count(seq) FILTER (status IN ('success', 'pass')) = count(seq))::INT AS is_success,
    count(seq) FILTER (status IN ('success', 'pass')) AS num_success,
    count(seq) FILTER (status = 'warn') AS num_warn,
    count(seq) FILTER (status IN ('error', 'fail')) AS num_error,
    count(seq) FILTER (status = 'skipped') AS num_skip,
    count(seq) AS num_total,
    elapsed_time,
    round(sum(ifnull(bytes_billed, 0))::DECIMAL(28, 0) * 0.000000001, 1)::DOUBLE AS gb_processed,
    concat(string_agg(line, '' ORDER BY seq) FILTER (status IN ('error', 'fail'))) AS errors,
    concat(string_agg(line, '' ORDER BY seq) FILTER (status = 'warn')) AS warnings
FROM runs
LEFT JOIN steps USING (run_id)
GROUP BY run_id, elapsed_time
