SELECT order_year, order_channel, count(*) AS line_count,
       sum(order_id)::DECIMAL(38, 0) AS order_id_sum, sum(qty)::BIGINT AS qty_sum,
       sum(unit_price) AS unit_price_sum, sum(cost) AS cost_sum,
       sum(customer_age)::BIGINT AS customer_age_sum
FROM valued_lines
GROUP BY ALL
