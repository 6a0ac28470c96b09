-- Dated snapshot files of every feed: exact <prefix>YYYYMMDD<ext> names with a valid date.
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM landed_files
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(name, 'ibbi_auctions_[0-9]{8}\.xls') THEN 'ibbi'
                WHEN regexp_full_match(name, 'albion_auctions_[0-9]{8}\.csv') THEN 'albion'
                WHEN regexp_full_match(name, 'bank_e_auctions_[0-9]{8}\.csv') THEN 'bank_e'
                WHEN regexp_full_match(name, 'web3_auctions_[0-9]{8}\.csv') THEN 'web3' END AS feed,
           CAST(try_strptime(regexp_extract(name, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM named
)
SELECT feed, file_path, snapshot_date, modified_at, size_bytes
FROM typed WHERE feed IS NOT NULL AND snapshot_date IS NOT NULL
