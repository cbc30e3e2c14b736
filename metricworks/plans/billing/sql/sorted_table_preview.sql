SELECT row_number() OVER (
           ORDER BY user_id, age, first_name, last_name, city, reg_date, churn_date, tariff
       )::INT AS place, *
FROM subscribers
QUALIFY place <= 20
