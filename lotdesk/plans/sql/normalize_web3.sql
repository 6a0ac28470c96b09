-- Latest web3 snapshot conformed: chain cut to three pipe pieces, state as location, nulls as '-'.
WITH files AS (
    SELECT DISTINCT file_path,
           CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM web3_rows
),
latest AS (
    SELECT file_path FROM files
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM files WHERE snapshot_date <= DATE '2025-06-30')
),
cut AS (
    SELECT *, array_to_string(string_split(organisation_chain, '|')[1:3], '|') AS organisation
    FROM web3_rows WHERE file_path IN (SELECT file_path FROM latest)
),
conformed AS (
    SELECT coalesce(auction_id, '-') AS auction_id,
           coalesce(organisation, '-') AS organisation,
           coalesce(CASE WHEN contains(organisation, 'Govt of ')
                         THEN regexp_replace(regexp_extract(organisation, 'Govt of ([^|]*)', 1), '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') END,
                    '-') AS location,
           CASE WHEN regexp_full_match(submission_end_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4} +[0-9]{1,2}:[0-9]{2} +[AaPp][Mm]')
                THEN CAST(try_strptime(regexp_replace(submission_end_date, ' +', ' ', 'g'), '%d-%b-%Y %I:%M %p') AS DATE)
           END AS deadline,
           coalesce(starting_price, '-') AS reserve_price,
           coalesce(emd_amount, '-') AS emd,
           coalesce(product_category, '-') AS category,
           'link_of_website_web3' AS source
    FROM cut
)
SELECT *, CAST(date_diff('day', DATE '2025-06-30', deadline) AS INTEGER) AS days_until_submission FROM conformed
