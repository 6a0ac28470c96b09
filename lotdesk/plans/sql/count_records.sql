-- Records and distinct ids per landed file, with the records of the whole snapshot day.
WITH per_file AS (
    SELECT 'ibbi' AS feed, file_path, count(*) AS records, count(DISTINCT cin_no) AS distinct_ids FROM ibbi_rows GROUP BY file_path
    UNION ALL
    SELECT 'albion', file_path, count(*), count(DISTINCT auction_id) FROM albion_rows GROUP BY file_path
    UNION ALL
    SELECT 'bank_e', file_path, count(*), count(DISTINCT auction_id) FROM bank_e_rows GROUP BY file_path
    UNION ALL
    SELECT 'web3', file_path, count(*), count(DISTINCT auction_id) FROM web3_rows GROUP BY file_path
),
dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM per_file
)
SELECT feed, snapshot_date, file_path, records, distinct_ids,
       sum(records) OVER (PARTITION BY feed, snapshot_date) AS snapshot_records
FROM dated
