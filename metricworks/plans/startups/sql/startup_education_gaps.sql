-- with: company_people
SELECT size_group, count(people) AS company_count, coalesce(sum(people), 0)::BIGINT AS people_count,
       avg(lacking / people) AS share_without_edu
FROM (
    VALUES ('single', 1, 1), ('small', 2, 2), ('medium', 3, 10), ('large', 11, 'infinity'::DOUBLE)
) sizes (size_group, fewest, most)
LEFT JOIN (
    SELECT count(*) AS people,
           count(*) FILTER (coalesce(list_count(institutions), 0) = 0) AS lacking
    FROM company_people
    GROUP BY company_id
) ON people BETWEEN fewest AND most
GROUP BY size_group
