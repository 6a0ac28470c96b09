-- Latest snapshot by modification time against the latest by name date, per feed (up to 2025-06-30).
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM landed_files
),
typed AS (
    SELECT file_path, modified_at,
           CASE WHEN regexp_full_match(name, 'ibbi_auctions_[0-9]{8}\.xls') THEN 'ibbi'
                WHEN regexp_full_match(name, 'albion_auctions_[0-9]{8}\.csv') THEN 'albion'
                WHEN regexp_full_match(name, 'bank_e_auctions_[0-9]{8}\.csv') THEN 'bank_e'
                WHEN regexp_full_match(name, 'web3_auctions_[0-9]{8}\.csv') THEN 'web3' END AS feed,
           CAST(try_strptime(regexp_extract(name, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM named
),
eligible AS (
    SELECT * FROM typed WHERE feed IS NOT NULL AND snapshot_date IS NOT NULL AND snapshot_date <= DATE '2025-06-30'
),
per_feed AS (
    SELECT feed, max(snapshot_date) AS name_date,
           arg_max(snapshot_date, (modified_at, snapshot_date)) AS mtime_date
    FROM eligible GROUP BY feed
)
SELECT feed, name_date, mtime_date, mtime_date <> name_date AS differs,
       (SELECT count(*) FROM eligible e WHERE e.feed = p.feed AND e.snapshot_date = p.mtime_date) AS mtime_file_count
FROM per_feed p
