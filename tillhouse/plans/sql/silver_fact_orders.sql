SELECT ord_id AS order_id, ord_number AS order_number, cust_key,
       nullif(upper(trim(line.prd_key, ' ')), '') AS prd_key, qty, unit_price, cost, order_date,
       nullif(upper(trim(channel, ' ')), '') AS order_channel
FROM crm_sales_details AS line
LEFT JOIN silver_dim_customer ON customer_id = cust_id
LEFT JOIN silver_dim_product AS product ON product.prd_key = upper(trim(line.prd_key, ' '))
