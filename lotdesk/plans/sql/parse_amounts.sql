-- Every distinct money text per feed and column with its amount (Indian grouping, rupee prefixes, Lakh, Crore).
WITH raw AS (
    SELECT 'ibbi' AS feed, 'reserve_price' AS "column", reserve_price AS raw FROM ibbi_rows
    UNION ALL SELECT 'albion', 'reserve_price', reserve_price FROM albion_rows
    UNION ALL SELECT 'bank_e', 'reserve_price', reserve_price FROM bank_e_rows
    UNION ALL SELECT 'bank_e', 'emd', emd FROM bank_e_rows
    UNION ALL SELECT 'web3', 'starting_price', starting_price FROM web3_rows
    UNION ALL SELECT 'web3', 'emd_amount', emd_amount FROM web3_rows
),
counted AS (SELECT feed, "column", raw, count(*) AS rows FROM raw GROUP BY ALL),
body AS (
    SELECT *, regexp_replace(regexp_replace(raw, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), '^(?i:₹|rs\.?)[\s\p{Z}\x{85}\x{1c}-\x{1f}]*', '') AS b FROM counted
)
SELECT feed, "column", raw,
       CASE
           WHEN regexp_full_match(b, '[0-9][0-9,]*(\.[0-9]{1,2})?') AND NOT contains(b, ',,')
               THEN CAST(replace(b, ',', '') AS DECIMAL(20, 2))
           WHEN regexp_full_match(b, '(?i)[0-9]+(\.[0-9]+)?[\s\p{Z}\x{85}\x{1c}-\x{1f}]+lakh')
               THEN CAST(CAST(regexp_extract(b, '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(38, 10)) * 100000 AS DECIMAL(20, 2))
           WHEN regexp_full_match(b, '(?i)[0-9]+(\.[0-9]+)?[\s\p{Z}\x{85}\x{1c}-\x{1f}]+cr')
               THEN CAST(CAST(regexp_extract(b, '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(38, 10)) * 10000000 AS DECIMAL(20, 2))
       END AS amount,
       rows
FROM body
