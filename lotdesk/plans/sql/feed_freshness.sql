-- Per feed: first and latest snapshot date, distinct days, age, largest gap and files dated after 2025-06-30.
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM landed_files
),
typed AS (
    SELECT CASE WHEN regexp_full_match(name, 'ibbi_auctions_[0-9]{8}\.xls') THEN 'ibbi'
                WHEN regexp_full_match(name, 'albion_auctions_[0-9]{8}\.csv') THEN 'albion'
                WHEN regexp_full_match(name, 'bank_e_auctions_[0-9]{8}\.csv') THEN 'bank_e'
                WHEN regexp_full_match(name, 'web3_auctions_[0-9]{8}\.csv') THEN 'web3' END AS feed,
           CAST(try_strptime(regexp_extract(name, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM named
),
files AS (SELECT * FROM typed WHERE feed IS NOT NULL AND snapshot_date IS NOT NULL),
days AS (SELECT DISTINCT feed, snapshot_date FROM files WHERE snapshot_date <= DATE '2025-06-30'),
gaps AS (
    SELECT *, date_diff('day', lag(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date), snapshot_date) AS gap FROM days
)
SELECT feed, min(snapshot_date) AS first_date, max(snapshot_date) AS latest_date, count(*) AS snapshot_days,
       CAST(date_diff('day', max(snapshot_date), DATE '2025-06-30') AS INTEGER) AS age_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS largest_gap_days,
       (SELECT count(*) FROM files f WHERE f.feed = g.feed AND f.snapshot_date > DATE '2025-06-30') AS future_files
FROM gaps g GROUP BY feed
