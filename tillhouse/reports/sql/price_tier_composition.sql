SELECT order_year, month_number, month_name, price_tier, sum(sales) AS total_sales,
       (rank() OVER (PARTITION BY order_year, month_number ORDER BY total_sales DESC))::INT
           AS sales_rank
FROM shown_lines
GROUP BY order_year, month_number, month_name, price_tier
