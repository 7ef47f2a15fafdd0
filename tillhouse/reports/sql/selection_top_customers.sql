SELECT selection_id, customer_name, sum(profit) AS gross_profit, sum(sales) AS total_sales,
       (rank() OVER (PARTITION BY selection_id ORDER BY gross_profit DESC))::INT AS profit_rank
FROM lines_per_selection
GROUP BY selection_id, customer_name
QUALIFY profit_rank <= 10
