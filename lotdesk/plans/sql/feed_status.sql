-- Per feed: whether its latest snapshot (name date up to 2025-06-30) loads, or why not.
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM landed_files
),
typed AS (
    SELECT file_path, header,
           CASE WHEN regexp_full_match(name, 'ibbi_auctions_[0-9]{8}\.xls') THEN 'ibbi'
                WHEN regexp_full_match(name, 'albion_auctions_[0-9]{8}\.csv') THEN 'albion'
                WHEN regexp_full_match(name, 'bank_e_auctions_[0-9]{8}\.csv') THEN 'bank_e'
                WHEN regexp_full_match(name, 'web3_auctions_[0-9]{8}\.csv') THEN 'web3' END AS feed,
           CAST(try_strptime(regexp_extract(name, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM named
),
files AS (SELECT * FROM typed WHERE feed IS NOT NULL AND snapshot_date IS NOT NULL),
needs AS (
    SELECT * FROM (VALUES
        ('ibbi', ['CIN No.', 'Name of Corporate Debtor', 'Last date of Submission', 'Reserve Price'], 0),
        ('albion', ['Auction ID', 'Heading', 'Location', 'Bank Name', 'Reserve Price', 'Auction Date'], 0),
        ('bank_e', ['Auction ID', 'Bank/Organisation Name', 'City/District', 'Sealed Bid Submission last date', 'Reserve Price', 'EMD'], 14),
        ('web3', ['Organisation Chain', 'Auction ID', 'EMD Amount', 'Starting Price', 'Submission End Date', 'Product Category'], 0)
    ) AS t(feed, needed, min_fields)
),
checked AS (
    SELECT f.*, n.min_fields,
           CASE WHEN f.feed = 'ibbi' THEN string_split(f.header, chr(9)) ELSE string_split(f.header, ',') END AS fields,
           list_filter(n.needed, lambda x: NOT list_contains(CASE WHEN f.feed = 'ibbi' THEN string_split(f.header, chr(9)) ELSE string_split(f.header, ',') END, x)) AS missing
    FROM files f JOIN needs n USING (feed)
),
problems AS (
    SELECT *,
           CASE WHEN header IS NULL OR header = '' THEN 'empty header'
                WHEN len(missing) > 0 THEN 'missing column: ' || missing[1]
                WHEN len(fields) < min_fields THEN 'too few header fields' END AS problem
    FROM checked
)
, latest AS (
    SELECT * FROM problems p
    WHERE snapshot_date <= DATE '2025-06-30'
      AND snapshot_date = (SELECT max(snapshot_date) FROM problems x WHERE x.feed = p.feed AND x.snapshot_date <= DATE '2025-06-30')
),
per_feed AS (
    SELECT feed, max(snapshot_date) AS snapshot_date, count(*) AS files,
           arg_min(problem, (problem IS NULL, file_path)) AS problem
    FROM latest GROUP BY feed
)
SELECT n.feed,
       CASE WHEN p.files IS NULL THEN 'missing' WHEN p.problem IS NOT NULL THEN 'failed' ELSE 'loaded' END AS status,
       CASE WHEN p.files IS NULL THEN 'no snapshot' ELSE p.problem END AS reason,
       p.snapshot_date, coalesce(p.files, 0) AS files
FROM needs n LEFT JOIN per_feed p USING (feed)
