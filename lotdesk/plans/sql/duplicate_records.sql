-- Rows, distinct rows and repeated rows of every landed file.
WITH counted AS (
    SELECT file_path, 'ibbi' AS feed, count(*) AS n FROM ibbi_rows GROUP BY ALL
    UNION ALL SELECT file_path, 'albion', count(*) FROM albion_rows GROUP BY ALL
    UNION ALL SELECT file_path, 'bank_e', count(*) FROM bank_e_rows GROUP BY ALL
    UNION ALL SELECT file_path, 'web3', count(*) FROM web3_rows GROUP BY ALL
),
distinct_counts AS (
    SELECT file_path, count(*) AS d FROM (SELECT DISTINCT * FROM ibbi_rows) GROUP BY file_path
    UNION ALL SELECT file_path, count(*) FROM (SELECT DISTINCT * FROM albion_rows) GROUP BY file_path
    UNION ALL SELECT file_path, count(*) FROM (SELECT DISTINCT * FROM bank_e_rows) GROUP BY file_path
    UNION ALL SELECT file_path, count(*) FROM (SELECT DISTINCT * FROM web3_rows) GROUP BY file_path
)
SELECT c.file_path, c.feed, c.n AS rows, d.d AS distinct_rows, c.n - d.d AS repeated_rows
FROM counted c JOIN distinct_counts d USING (file_path)
