-- with: exact_bills
SELECT *
FROM exact_bills
SEMI JOIN (FROM subscribers WHERE churn_date IS NULL) USING (user_id, tariff)
