WITH lines AS (
    SELECT * REPLACE (coalesce(company_id, company_id_incomplete) AS company_id) FROM company_rounds
)
SELECT company_id, founded_at, closed_at, investment_rounds, funding_rounds, funding_total,
       milestones, deals, staff,
       lower(regexp_replace(
           COLUMNS([
               'company_name', 'category_code', 'status', 'web_domain', 'network_username',
               'country_code'
           ]),
           '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
       )),
       count(funding_round_id) OVER (PARTITION BY company_id) AS round_lines
FROM lines
WHERE company_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY company_id)
