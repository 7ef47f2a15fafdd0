SELECT order_date::DATE AS order_day, nullif(upper(trim(channel, ' ')), '') AS order_channel,
       count(*) AS line_count, coalesce(sum(qty::DECIMAL(20, 0) * unit_price), 0) AS total_sales,
       coalesce(sum(qty::DECIMAL(20, 0) * (coalesce(unit_price, 0) - coalesce(cost, 0))), 0)
           AS gross_profit
FROM crm_sales_details AS line
LEFT JOIN silver_dim_product AS product ON product.prd_key = upper(trim(line.prd_key, ' '))
GROUP BY 1, 2
