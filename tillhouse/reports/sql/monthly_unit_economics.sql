SELECT order_year, month_number, month_name,
       sum(sales) / count(DISTINCT a_customer) AS sales_per_customer,
       coalesce(sum(sales) / nullif(sum(qty), 0), 0) AS avg_selling_price
FROM shown_lines
GROUP BY ALL
