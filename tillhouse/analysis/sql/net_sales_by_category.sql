WITH lines AS (
    SELECT year(order_date) AS order_year, category, upper(trim(status, ' ')) AS fate,
           coalesce(qty::DECIMAL(20, 0) * unit_price, 0) AS sales
    FROM crm_sales_details AS line
    LEFT JOIN silver_dim_customer ON customer_id = cust_id
    LEFT JOIN silver_dim_product AS product ON product.prd_key = upper(trim(line.prd_key, ' '))
)
SELECT order_year, category, sum(sales) AS booked_sales,
       coalesce(sum(sales) FILTER (fate = 'CANCELLED'), 0) AS cancelled_sales,
       coalesce(sum(sales) FILTER (fate = 'RETURNED'), 0) AS returned_sales,
       booked_sales - cancelled_sales - returned_sales AS net_sales,
       (cancelled_sales + returned_sales) / nullif(booked_sales, 0) AS lost_share
FROM lines
GROUP BY order_year, category
