SELECT selection_id, category, product_name, sum(sales) AS total_sales,
       count(DISTINCT an_order) AS total_orders
FROM lines_per_selection
GROUP BY selection_id, min_sales, category, product_name
HAVING min_sales IS NULL OR total_sales >= min_sales
