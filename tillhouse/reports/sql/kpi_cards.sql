SELECT order_year, sum(sales) AS total_sales, sum(profit) AS gross_profit,
       count(DISTINCT an_order) AS total_orders, count(DISTINCT a_customer) AS unique_customers,
       coalesce(gross_profit / nullif(total_sales, 0), 0) AS profit_margin,
       total_sales / unique_customers AS sales_per_customer,
       gross_profit / unique_customers AS profit_per_customer,
       coalesce(total_sales / nullif(sum(qty), 0), 0) AS avg_selling_price,
       total_sales / total_orders AS avg_order_value
FROM shown_lines
GROUP BY order_year
