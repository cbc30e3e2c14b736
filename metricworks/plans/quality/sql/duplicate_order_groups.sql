SELECT unnest(ids) AS order_id, list_min(ids) AS first_order_id, len(ids) AS group_size, user_id,
       created_ts_msk, event_id
FROM (SELECT * EXCLUDE (order_id), list(order_id) AS ids FROM ticket_orders GROUP BY ALL)
WHERE len(ids) > 1
