WITH signed AS (
    SELECT lower(currency_code) AS currency, revenue,
           unnest(['negative', 'zero', 'positive', 'missing']) AS revenue_kind,
           unnest([revenue < 0, revenue = 0, revenue > 0, revenue IS NULL]) AS applies
    FROM ticket_orders
)
SELECT currency, revenue_kind, count(*) FILTER (applies) AS order_count,
       coalesce(sum(revenue) FILTER (applies), 0) AS revenue_sum,
       order_count / count(*) AS order_share
FROM signed
GROUP BY currency, revenue_kind
