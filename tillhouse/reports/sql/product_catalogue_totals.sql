SELECT order_year, false AS is_total, category, product_name, sum(sales) AS total_sales,
       count(DISTINCT an_order) AS total_orders,
       (rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC))::INT AS sales_rank
FROM shown_lines
GROUP BY order_year, category, product_name
UNION ALL
SELECT order_year, true, NULL, NULL, sum(sales), count(DISTINCT an_order), NULL
FROM shown_lines
GROUP BY order_year
