-- Rows per feed and days from snapshot date to parsed deadline, snapshots up to 2025-06-30.
WITH hist AS (
    SELECT 'ibbi' AS feed, file_path,
           CASE WHEN regexp_full_match(last_date_of_submission, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(last_date_of_submission, '%d-%m-%Y') AS DATE) END AS deadline
    FROM ibbi_rows
    UNION ALL
    SELECT 'albion', file_path,
           CASE WHEN regexp_full_match(auction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(auction_date, '%d/%m/%Y') AS DATE) END
    FROM albion_rows
    UNION ALL
    SELECT 'bank_e', file_path,
           CASE WHEN regexp_full_match(sealed_bid_submission_last_date, '[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}')
                THEN CAST(try_strptime(regexp_replace(sealed_bid_submission_last_date, ' +', ' ', 'g'), '%d %b %Y') AS DATE) END
    FROM bank_e_rows
    UNION ALL
    SELECT 'web3', file_path,
           CASE WHEN regexp_full_match(submission_end_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} +[0-9]{1,2}:[0-9]{2} +[AaPp][Mm]')
                THEN CAST(try_strptime(regexp_replace(submission_end_date, ' +', ' ', 'g'), '%d-%b-%Y %I:%M %p') AS DATE) END
    FROM web3_rows
),
dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM hist
)
SELECT feed, CAST(date_diff('day', snapshot_date, deadline) AS INTEGER) AS lead_days, count(*) AS rows
FROM dated WHERE snapshot_date <= DATE '2025-06-30' AND deadline IS NOT NULL
GROUP BY ALL
