SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_read,
       count(*) AS rows_loaded,
       count(*) FILTER (birthdate IS NULL OR province IS NULL) AS rows_incomplete
FROM silver_dim_customer
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM crm_prd_info), count(*),
       count(*) FILTER (cost IS NULL OR list_price IS NULL)
FROM silver_dim_product
UNION ALL
SELECT 'fact_orders', (SELECT count(*) FROM crm_sales_details), count(*),
       count(*) FILTER (cust_key IS NULL OR cost IS NULL)
FROM silver_fact_orders
