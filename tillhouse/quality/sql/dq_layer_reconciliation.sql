WITH counts(entity, bronze_rows, keyless_rows, silver_rows, gold_rows) AS (
    SELECT 'customers', count(*), count(*) FILTER (coalesce(trim(cust_key, ' '), '') = ''),
           (SELECT count(*) FROM silver_dim_customer), (SELECT count(*) FROM gold_dim_customer_info)
    FROM crm_cust_info
    UNION ALL
    SELECT 'products', count(*), count(*) FILTER (coalesce(trim(prd_key, ' '), '') = ''),
           (SELECT count(*) FROM silver_dim_product), (SELECT count(*) FROM gold_dim_product_info)
    FROM crm_prd_info
    UNION ALL
    SELECT 'order_lines', count(*), 0,
           (SELECT count(*) FROM silver_fact_orders), (SELECT count(*) FROM gold_sales_analytics)
    FROM crm_sales_details
)
SELECT entity, bronze_rows, keyless_rows,
       greatest(bronze_rows - keyless_rows - silver_rows, 0) AS superseded_rows,
       greatest(silver_rows - bronze_rows, 0) AS added_rows, silver_rows, gold_rows,
       if(keyless_rows = 0 AND added_rows = 0 AND gold_rows = silver_rows, 'pass', 'fail') AS status
FROM counts
