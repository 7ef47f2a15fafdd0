SELECT order_year, month_number, month_name, sum(sales) AS total_sales, sum(profit) AS gross_profit,
       coalesce(sum(profit) / nullif(sum(sales), 0), 0) AS profit_margin
FROM shown_lines
GROUP BY ALL
