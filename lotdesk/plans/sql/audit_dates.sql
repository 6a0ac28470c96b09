-- Per source: rows and rows whose deadline is missing or unparseable.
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
eligible AS (
    SELECT * FROM typed
    WHERE feed IS NOT NULL AND snapshot_date IS NOT NULL AND snapshot_date <= DATE '2025-06-30'
),
latest AS (
    SELECT * FROM eligible e WHERE snapshot_date = (SELECT max(snapshot_date) FROM eligible x WHERE x.feed = e.feed)
),
split_headers AS (
    SELECT *, CASE WHEN feed = 'ibbi' THEN string_split(header, chr(9)) ELSE string_split(header, ',') END AS f
    FROM latest
),
checked AS (
    SELECT feed, file_path,
           coalesce(header IS NULL OR header = ''
               OR (feed = 'ibbi' AND NOT list_has_all(f, ['CIN No.', 'Name of Corporate Debtor', 'Last date of Submission', 'Reserve Price']))
               OR (feed = 'albion' AND NOT list_has_all(f, ['Auction ID', 'Heading', 'Location', 'Bank Name', 'Reserve Price', 'Auction Date']))
               OR (feed = 'bank_e' AND (NOT list_has_all(f, ['Auction ID', 'Bank/Organisation Name', 'City/District', 'Sealed Bid Submission last date', 'Reserve Price', 'EMD']) OR len(f) < 14))
               OR (feed = 'web3' AND NOT list_has_all(f, ['Organisation Chain', 'Auction ID', 'EMD Amount', 'Starting Price', 'Submission End Date', 'Product Category'])),
               TRUE) AS bad
    FROM split_headers
),
loaded AS (
    SELECT feed, file_path FROM checked WHERE feed NOT IN (SELECT feed FROM checked WHERE bad)
),
unioned AS (
    SELECT cin_no AS auction_id, name_of_corporate_debtor AS organisation, '-' AS location,
           CASE WHEN regexp_full_match(last_date_of_submission, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(last_date_of_submission, '%d-%m-%Y') AS DATE) END AS deadline,
           reserve_price, '-' AS emd, '-' AS category, 'IBBI' AS source
    FROM ibbi_rows WHERE file_path IN (SELECT file_path FROM loaded WHERE feed = 'ibbi')
    UNION ALL
    SELECT auction_id, bank_name, location,
           CASE WHEN regexp_full_match(auction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(auction_date, '%d/%m/%Y') AS DATE) END,
           reserve_price, '-', nullif(regexp_extract(heading, '([^\s\p{Z}\x{85}\x{1c}-\x{1f}]+)', 1), ''), 'Albion'
    FROM albion_rows WHERE file_path IN (SELECT file_path FROM loaded WHERE feed = 'albion')
    UNION ALL
    SELECT auction_id, bank_organisation_name, city_district,
           CASE WHEN regexp_full_match(sealed_bid_submission_last_date, '[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}')
                THEN CAST(try_strptime(regexp_replace(sealed_bid_submission_last_date, ' +', ' ', 'g'), '%d %b %Y') AS DATE) END,
           reserve_price, emd, c13, 'link_of_e_auction'
    FROM bank_e_rows WHERE file_path IN (SELECT file_path FROM loaded WHERE feed = 'bank_e')
    UNION ALL
    SELECT coalesce(auction_id, '-'),
           coalesce(array_to_string(string_split(organisation_chain, '|')[1:3], '|'), '-'),
           coalesce(CASE WHEN contains(array_to_string(string_split(organisation_chain, '|')[1:3], '|'), 'Govt of ')
                         THEN regexp_replace(regexp_extract(array_to_string(string_split(organisation_chain, '|')[1:3], '|'), 'Govt of ([^|]*)', 1), '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') END, '-'),
           CASE WHEN regexp_full_match(submission_end_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} +[0-9]{1,2}:[0-9]{2} +[AaPp][Mm]')
                THEN CAST(try_strptime(regexp_replace(submission_end_date, ' +', ' ', 'g'), '%d-%b-%Y %I:%M %p') AS DATE) END,
           coalesce(starting_price, '-'), coalesce(emd_amount, '-'), coalesce(product_category, '-'), 'link_of_website_web3'
    FROM web3_rows WHERE file_path IN (SELECT file_path FROM loaded WHERE feed = 'web3')
),
combined AS (
    SELECT *, CAST(date_diff('day', DATE '2025-06-30', deadline) AS INTEGER) AS days_until_submission FROM unioned
)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE deadline IS NULL) AS bad_dates,
       count(*) FILTER (WHERE deadline IS NULL) > 0 AS any_bad,
       CAST(count(*) FILTER (WHERE deadline IS NULL) AS DOUBLE) / count(*) AS share_bad
FROM combined GROUP BY source
