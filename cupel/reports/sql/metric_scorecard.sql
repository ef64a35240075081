SELECT count(*) FILTER (status IN ('PASS', 'OK')) AS checks_passing,
       count(*) FILTER (prefix(status, 'FAIL')) AS checks_failing,
       (SELECT count(*) FROM metric_results) AS total_results
FROM latest_metric_status
