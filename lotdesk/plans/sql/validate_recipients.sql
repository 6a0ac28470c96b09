-- Recipient lists split on commas, pieces stripped, empty pieces dropped; valid when all contain @.
WITH split AS (
    SELECT subscription_id,
           list_filter(list_transform(string_split(coalesce(recipients, ''), ','), lambda x: regexp_replace(x, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')), lambda x: x <> '') AS addresses
    FROM subscriptions
)
SELECT subscription_id, addresses,
       len(addresses) > 0 AND list_bool_and(list_transform(addresses, lambda a: contains(a, '@'))) AS valid,
       CASE WHEN len(addresses) = 0 THEN 'empty'
            WHEN NOT list_bool_and(list_transform(addresses, lambda a: contains(a, '@'))) THEN 'bad address' END AS reason
FROM split
