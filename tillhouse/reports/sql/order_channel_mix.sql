SELECT order_year, order_channel, count(DISTINCT an_order) AS total_orders,
       total_orders / sum(total_orders) OVER (PARTITION BY order_year) AS order_share,
       sum(sales) / total_orders AS avg_order_value, count(category) AS categorised_lines,
       (rank() OVER (PARTITION BY order_year ORDER BY total_orders DESC))::INT AS orders_rank
FROM shown_lines
GROUP BY order_year, order_channel
