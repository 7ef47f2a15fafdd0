SELECT order_year, province, sum(sales) AS total_sales,
       (rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC))::INT AS sales_rank
FROM shown_lines
GROUP BY order_year, province
