-- Auction ids with two or more distinct records on one snapshot day of a feed (up to 2025-06-30).
WITH recs AS (
    SELECT 'ibbi' AS feed, file_path, cin_no AS auction_id,
           to_json(struct_pack(cin_no, name_of_corporate_debtor, type_of_sale, date_of_announcement, last_date_of_submission, reserve_price)) AS record
    FROM ibbi_rows
    UNION ALL
    SELECT 'albion', file_path, auction_id,
           to_json(struct_pack(auction_id, heading, location, bank_name, reserve_price, auction_date))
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
)
SELECT feed, snapshot_date, auction_id, count(DISTINCT record) AS distinct_records, count(*) AS rows
FROM dated WHERE snapshot_date <= DATE '2025-06-30'
GROUP BY ALL HAVING count(DISTINCT record) >= 2
