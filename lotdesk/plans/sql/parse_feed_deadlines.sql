-- Every distinct raw deadline text per feed, parsed with the feed's format, with its row count.
WITH raw AS (
    SELECT 'ibbi' AS feed, last_date_of_submission AS raw,
           CASE WHEN regexp_full_match(last_date_of_submission, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(last_date_of_submission, '%d-%m-%Y') END AS deadline
    FROM ibbi_rows
    UNION ALL
    SELECT 'albion', auction_date,
           CASE WHEN regexp_full_match(auction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(auction_date, '%d/%m/%Y') END
    FROM albion_rows
    UNION ALL
    SELECT 'bank_e', sealed_bid_submission_last_date,
           CASE WHEN regexp_full_match(sealed_bid_submission_last_date, '[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}')
                THEN try_strptime(regexp_replace(sealed_bid_submission_last_date, ' +', ' ', 'g'), '%d %b %Y') END
    FROM bank_e_rows
    UNION ALL
    SELECT 'web3', submission_end_date,
           CASE WHEN regexp_full_match(submission_end_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} +[0-9]{1,2}:[0-9]{2} +[AaPp][Mm]')
                THEN try_strptime(regexp_replace(submission_end_date, ' +', ' ', 'g'), '%d-%b-%Y %I:%M %p') END
    FROM web3_rows
)
SELECT feed, raw, deadline, count(*) AS rows FROM raw GROUP BY ALL
