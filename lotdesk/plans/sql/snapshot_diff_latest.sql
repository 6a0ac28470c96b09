-- Per feed, ids added, removed, kept and changed between its two newest snapshot days (up to 2025-06-30).
WITH recs AS (
    SELECT 'ibbi' AS feed, file_path, cin_no AS auction_id,
           to_json(struct_pack(cin_no, name_of_corporate_debtor, type_of_sale, date_of_announcement, last_date_of_submission, reserve_price)) AS record
    FROM ibbi_rows
    UNION ALL
    SELECT 'albion', file_path, auction_id, to_json(struct_pack(auction_id, heading, location, bank_name, reserve_price, auction_date))
    FROM albion_rows
    UNION ALL
    SELECT 'bank_e', file_path, auction_id,
           to_json(struct_pack(c0, auction_id, bank_organisation_name, asset_on_auction, city_district, sealed_bid_submission_last_date,
                               reserve_price, emd, event_type, drt_name, c10, c11, c12, c13, c14))
    FROM bank_e_rows
    UNION ALL
    SELECT 'web3', file_path, auction_id,
           to_json(struct_pack(organisation_chain, auction_id, emd_amount, starting_price, submission_start_date,
                               submission_end_date, auction_start_date, product_category))
    FROM web3_rows
),
dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_path, '([0-9]{8})\.[^./]+$', 1), '%Y%m%d') AS DATE) AS snapshot_date
    FROM recs WHERE auction_id IS NOT NULL AND auction_id <> ''
),
kept_rows AS (SELECT * FROM dated WHERE snapshot_date <= DATE '2025-06-30'),
days AS (
    SELECT feed, snapshot_date, row_number() OVER (PARTITION BY feed ORDER BY snapshot_date DESC) AS k
    FROM (SELECT DISTINCT feed, snapshot_date FROM kept_rows)
),
pair AS (
    SELECT l.feed, l.snapshot_date AS latest, p.snapshot_date AS previous
    FROM days l JOIN days p ON l.feed = p.feed AND l.k = 1 AND p.k = 2
),
sets AS (
    SELECT r.feed, r.auction_id,
           coalesce(list_sort(list(DISTINCT r.record) FILTER (WHERE r.snapshot_date = p.latest)), []) AS l,
           coalesce(list_sort(list(DISTINCT r.record) FILTER (WHERE r.snapshot_date = p.previous)), []) AS pr
    FROM kept_rows r JOIN pair p ON r.feed = p.feed AND r.snapshot_date IN (p.latest, p.previous)
    GROUP BY r.feed, r.auction_id
)
SELECT p.feed, p.latest, p.previous,
       count(*) FILTER (WHERE len(s.l) > 0 AND len(s.pr) = 0) AS added,
       count(*) FILTER (WHERE len(s.l) = 0 AND len(s.pr) > 0) AS removed,
       count(*) FILTER (WHERE len(s.l) > 0 AND len(s.pr) > 0) AS kept,
       count(*) FILTER (WHERE len(s.l) > 0 AND len(s.pr) > 0 AND s.l <> s.pr) AS changed
FROM pair p LEFT JOIN sets s USING (feed)
GROUP BY p.feed, p.latest, p.previous
