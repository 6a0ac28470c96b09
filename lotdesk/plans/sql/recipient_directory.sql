-- Valid alert addresses (lower-cased) with the sorted subscriptions sending to them and their raw spellings.
WITH checked AS (
    SELECT *,
           list_filter(list_transform(string_split(coalesce(recipients, ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')), lambda x: x <> '') AS addresses
    FROM subscriptions
),
valid AS (
    SELECT subscription_id, addresses FROM checked
    WHERE sender IS NOT NULL AND len(addresses) > 0 AND list_bool_and(list_transform(addresses, lambda a: contains(a, '@')))
),
exploded AS (SELECT subscription_id, unnest(addresses) AS address FROM valid)
SELECT lower(address) AS address_key, list_sort(list(DISTINCT subscription_id)) AS subscriptions, count(DISTINCT address) AS spellings
FROM exploded GROUP BY 1
