SELECT order_year, month_number, month_name, customer_segment, sum(sales) AS total_sales,
       coalesce(
           total_sales / nullif(sum(total_sales) OVER (PARTITION BY order_year, month_number), 0), 0
       ) AS sales_share
FROM shown_lines
GROUP BY order_year, month_number, month_name, customer_segment
