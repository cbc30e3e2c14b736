SELECT line_no, funding_round_id, coalesce(company_id, company_id_incomplete) AS company_id,
       if(try_cast(funded_at AS DATE)::VARCHAR = funded_at, funded_at, NULL)::DATE AS funded_at,
       lower(regexp_replace(funding_round_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
           AS funding_round_type,
       raised_amount, pre_money_valuation, participants, is_first_round, is_last_round
FROM company_rounds
WHERE funding_round_id IS NOT NULL
