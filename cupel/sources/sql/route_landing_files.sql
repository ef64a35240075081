SELECT file_path, feed, count(*) - 1 AS data_records
FROM landing_records LEFT JOIN feed_patterns ON regexp_full_match(file_path, pattern)
GROUP BY ALL
