WITH ranked AS (
    SELECT order_year, customer_name, sum(profit) AS gross_profit, sum(sales) AS total_sales,
           (rank() OVER (PARTITION BY order_year ORDER BY gross_profit DESC))::INT AS profit_rank
    FROM shown_lines
    GROUP BY order_year, customer_name
)
SELECT *, (rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC))::INT AS sales_rank
FROM ranked
WHERE profit_rank <= 10
