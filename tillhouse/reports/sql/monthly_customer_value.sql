SELECT order_year, month_number, month_name, count(DISTINCT a_customer) AS unique_customers,
       sum(profit) / count(DISTINCT a_customer) AS profit_per_customer
FROM shown_lines
GROUP BY ALL
