-- Lender names spelled several ways across bank_e and albion rows (case and spacing ignored).
WITH names AS (
    SELECT bank_organisation_name AS name FROM bank_e_rows WHERE bank_organisation_name IS NOT NULL
    UNION ALL
    SELECT bank_name FROM albion_rows WHERE bank_name IS NOT NULL
),
per_name AS (SELECT name, count(*) AS n FROM names GROUP BY name)
SELECT lower(regexp_replace(regexp_replace(name, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), '[\s\p{Z}\x{85}\x{1c}-\x{1f}]+', ' ', 'g')) AS name_key,
       list_sort(list(name)) AS variants, sum(n) AS rows
FROM per_name GROUP BY 1 HAVING count(*) >= 2
