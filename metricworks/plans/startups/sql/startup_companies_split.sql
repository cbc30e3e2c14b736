-- with: first_company_lines
SELECT company_id, company_name, category_code, status,
       if(try_cast(founded_at AS DATE)::VARCHAR = founded_at, founded_at, NULL)::DATE AS founded_at,
       if(try_cast(closed_at AS DATE)::VARCHAR = closed_at, closed_at, NULL)::DATE AS closed_at,
       web_domain, network_username, country_code, investment_rounds, funding_rounds,
       funding_total, milestones, round_lines
FROM first_company_lines
