-- with: first_company_lines
SELECT company_id, unnest(staff, recursive := true) FROM first_company_lines
