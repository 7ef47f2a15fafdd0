SELECT order_id, cust_key, prd_key, coalesce(customer_name, '') AS customer_name, gender, birthdate,
       customer_age, age_group, province, customer_segment, product_name, category, price_tier,
       qty, unit_price, fact.cost, order_date::DATE AS order_date, order_channel
FROM silver_fact_orders AS fact
LEFT JOIN gold_dim_customer_info USING (cust_key)
LEFT JOIN gold_dim_product_info USING (prd_key)
