WITH lines AS (
    SELECT ord_id, cust_id, nullif(upper(trim(prd_key, ' ')), '') AS prd_key, qty, unit_price,
           order_date
    FROM crm_sales_details
),
linked AS (
    SELECT *,
           CASE WHEN cust_id IS NULL THEN 'missing'
                WHEN cust_id IN (SELECT customer_id FROM silver_dim_customer) THEN 'ok'
                ELSE 'unknown' END AS customer_link,
           CASE WHEN prd_key IS NULL THEN 'missing'
                WHEN prd_key IN (SELECT prd_key FROM silver_dim_product) THEN 'ok'
                ELSE 'unknown' END AS product_link
    FROM lines
)
SELECT * FROM linked WHERE customer_link <> 'ok' OR product_link <> 'ok'
