SELECT selection_id, count(sales) AS line_count, coalesce(sum(sales), 0) AS total_sales,
       coalesce(sum(profit), 0) AS gross_profit, count(DISTINCT an_order) AS total_orders,
       count(DISTINCT a_customer) AS unique_customers,
       coalesce(sum(profit) / nullif(sum(sales), 0), 0) AS profit_margin
FROM report_selections LEFT JOIN lines_per_selection USING (selection_id)
GROUP BY ALL
