SELECT product.prd_key, product.category, is_active,
       (DATE '2024-10-01' - launch_date)::INT AS age_days,
       max(order_date) FILTER (qty > 0) AS last_sold_date,
       (DATE '2024-10-01' - last_sold_date)::INT AS idle_days,
       coalesce(sum(qty) FILTER (order_date >= DATE '2023-10-01'), 0)::BIGINT AS units_last_year
FROM silver_dim_product AS product
LEFT JOIN gold_sales_analytics AS line
  ON line.prd_key = product.prd_key AND order_date < DATE '2024-10-01'
GROUP BY 1, 2, 3, 4
