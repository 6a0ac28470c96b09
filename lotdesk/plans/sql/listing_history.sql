-- First and last listing, snapshots seen, rows and last known deadline per feed and auction id.
WITH hist AS (
    SELECT 'ibbi' AS feed, file_path, cin_no AS auction_id,
           CASE WHEN regexp_full_match(last_date_of_submission, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(last_date_of_submission, '%d-%m-%Y') AS DATE) END AS deadline
    FROM ibbi_rows
    UNION ALL
    SELECT 'albion', file_path, auction_id,
           CASE WHEN regexp_full_match(auction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(auction_date, '%d/%m/%Y') AS DATE) END
    FROM albion_rows
    UNION ALL
    SELECT 'bank_e', file_path, auction_id,
           CASE WHEN regexp_full_match(sealed_bid_submission_last_date, '[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}')
                THEN CAST(try_strptime(regexp_replace(sealed_bid_submission_last_date, ' +', ' ', 'g'), '%d %b %Y') AS DATE) END
    FROM bank_e_rows
    UNION ALL
    SELECT 'web3', file_path, auction_id,
           CASE WHEN regexp_full_match(submission_end_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} +[0-9]{1,2}:[0-9]{2} +[AaPp][Mm]')
                THEN CAST(try_strptime(regexp_replace(submission_end_date, ' +', ' ', 'g'), '%d-%b-%Y %I:%M %p') AS DATE) END
    FROM web3_rows
),
dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM hist
    WHERE auction_id IS NOT NULL AND auction_id <> ''
),
kept AS (SELECT * FROM dated WHERE snapshot_date <= DATE '2025-06-30'),
per_id AS (
    SELECT feed, auction_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           count(DISTINCT snapshot_date) AS snapshots_seen, count(*) AS rows
    FROM kept GROUP BY ALL
),
last_deadline AS (
    SELECT k.feed, k.auction_id, max(k.deadline) AS last_deadline
    FROM kept k JOIN per_id p ON k.feed = p.feed AND k.auction_id = p.auction_id AND k.snapshot_date = p.last_seen
    GROUP BY ALL
),
newest AS (SELECT feed, max(snapshot_date) AS newest FROM kept GROUP BY feed)
SELECT p.feed, p.auction_id, p.first_seen, p.last_seen, p.snapshots_seen, p.rows, l.last_deadline,
       p.last_seen = n.newest AS in_latest
FROM per_id p JOIN last_deadline l USING (feed, auction_id) JOIN newest n USING (feed)
