SELECT (SELECT count(*) FROM crm_cust_info) AS bronze_customers,
       (SELECT count(*) FROM silver_dim_customer) AS silver_customers,
       count(*) AS gold_lines, sum(qty::DECIMAL(20, 0) * unit_price) AS total_sales,
       sum(qty::DECIMAL(20, 0) * (unit_price - cost)) AS total_gross_profit
FROM gold_sales_analytics
