-- with: first_company_lines
SELECT *
FROM first_company_lines
WHERE investment_rounds > 0 OR funding_rounds > 0 OR status = 'acquired'
