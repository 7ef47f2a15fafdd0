SELECT ord_id, prd_key, status, order_date, ship_date, due_date,
       coalesce(ship_date < order_date, false) AS shipped_before_order,
       coalesce(due_date < order_date, false) AS due_before_order
FROM crm_sales_details
WHERE shipped_before_order OR due_before_order
