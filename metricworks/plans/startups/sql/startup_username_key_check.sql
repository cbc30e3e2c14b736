-- with: company_people
WITH usernames AS (
    SELECT side,
           lower(regexp_replace(network_username, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
               AS username
    FROM (
        SELECT 'companies' AS side, network_username FROM company_rounds
        UNION ALL
        SELECT 'people', network_username FROM company_people
    )
    WHERE network_username IS NOT NULL
),
shared AS (SELECT username FROM usernames GROUP BY username HAVING count(DISTINCT side) = 2)
SELECT side, count(usernames.username) AS filled,
       count(DISTINCT usernames.username) AS distinct_names, filled - distinct_names AS surplus,
       surplus / nullif(filled, 0) AS surplus_share,
       count(DISTINCT shared.username) AS shared_names,
       shared_names / nullif(distinct_names, 0) AS shared_share
FROM (VALUES ('companies'), ('people')) sides (side)
LEFT JOIN usernames USING (side)
LEFT JOIN shared ON shared.username = usernames.username
GROUP BY side
