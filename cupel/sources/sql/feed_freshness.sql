SELECT feed, count(file_path) AS files, max(arrival) AS last_written,
       date_sub('second', last_written, TIMESTAMP '2024-07-01') AS freshness_seconds
FROM feed_patterns
LEFT JOIN (
    SELECT file_path, max(arrived_at) AS arrival FROM landing_records
    GROUP BY ALL HAVING count(*) > 1) ON regexp_full_match(file_path, pattern)
GROUP BY feed
