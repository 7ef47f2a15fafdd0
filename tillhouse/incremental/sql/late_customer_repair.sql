SELECT cust_id, later.cust_key, count(*) AS repaired_lines,
       coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0) AS repaired_sales,
       min(order_date) AS first_order_date
FROM crm_sales_details
ANTI JOIN silver_dim_customer AS earlier ON earlier.customer_id = cust_id
JOIN dim_customer_upsert AS later ON later.customer_id = cust_id
GROUP BY ALL
