-- bank_e listings closing within 0..7 days of 2025-06-30, numbered most urgent first.
WITH files AS (
    SELECT DISTINCT file_path,
           CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM bank_e_rows
),
latest AS (
    SELECT file_path FROM files
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM files WHERE snapshot_date <= DATE '2025-06-30')
),
conformed AS (
    SELECT auction_id,
           bank_organisation_name AS organisation,
           city_district AS location,
           CASE WHEN regexp_full_match(sealed_bid_submission_last_date, '[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}')
                THEN CAST(try_strptime(regexp_replace(sealed_bid_submission_last_date, ' +', ' ', 'g'), '%d %b %Y') AS DATE)
           END AS deadline,
           reserve_price, emd, c13 AS category, 'link_of_e_auction' AS source
    FROM bank_e_rows WHERE file_path IN (SELECT file_path FROM latest)
),
due AS (
    SELECT *, CAST(date_diff('day', DATE '2025-06-30', deadline) AS INTEGER) AS days_until_submission
    FROM conformed
)
SELECT CAST(row_number() OVER (
           ORDER BY days_until_submission, auction_id COLLATE "C" NULLS FIRST, organisation COLLATE "C" NULLS FIRST,
                    location COLLATE "C" NULLS FIRST, reserve_price COLLATE "C" NULLS FIRST,
                    emd COLLATE "C" NULLS FIRST, category COLLATE "C" NULLS FIRST) AS INTEGER) AS position,
       *
FROM due WHERE days_until_submission BETWEEN 0 AND 7
