-- Snapshot days on which an auction's deadline differs from its deadline on its previous day.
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
kept AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM hist
    WHERE auction_id IS NOT NULL AND auction_id <> ''
      AND CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) <= DATE '2025-06-30'
),
days AS (
    SELECT feed, snapshot_date, auction_id, count(*) AS rows, max(deadline) AS deadline FROM kept GROUP BY ALL
),
feed_days AS (
    SELECT feed, snapshot_date,
           lead(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date) AS next_date,
           lag(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT feed, snapshot_date FROM days)
)
, walked AS (
    SELECT feed, auction_id, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY feed, auction_id ORDER BY snapshot_date) AS previous_date,
           lag(deadline) OVER (PARTITION BY feed, auction_id ORDER BY snapshot_date) AS old_deadline,
           deadline AS new_deadline
    FROM days
)
SELECT *, CAST(date_diff('day', old_deadline, new_deadline) AS INTEGER) AS shift_days
FROM walked WHERE old_deadline IS NOT NULL AND new_deadline IS NOT NULL AND old_deadline <> new_deadline
