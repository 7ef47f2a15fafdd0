SELECT category, sum(qty::DECIMAL(20, 0) * unit_price) AS total_sales,
       sum(qty::DECIMAL(20, 0) * (unit_price - cost)) AS gross_profit,
       gross_profit / nullif(total_sales, 0) AS profit_margin,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT cust_key) AS unique_customers,
       sum(profit) AS dashboard_profit,
       dashboard_profit - coalesce(gross_profit, 0) AS profit_gap
FROM valued_lines
GROUP BY category
