SELECT *, (SELECT count(*) FROM raw_data) AS row_count
FROM raw_data
ORDER BY ALL ASC NULLS LAST
LIMIT 5
