SELECT order_year, category, count(DISTINCT an_order) AS total_orders,
       (rank() OVER (PARTITION BY order_year ORDER BY total_orders DESC))::INT AS orders_rank
FROM shown_lines
GROUP BY order_year, category
