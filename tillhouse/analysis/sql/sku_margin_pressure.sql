WITH years AS (
    SELECT prd_key, order_year, sum(sales) AS total_sales,
           sum(profit) / nullif(sum(sales), 0) AS profit_margin,
           sum(sales) / nullif(sum(qty::DECIMAL(20, 0) * list_price), 0) AS price_realisation,
           count(*) FILTER (unit_price < line.cost) AS lines_below_cost
    FROM valued_lines AS line JOIN gold_dim_product_info USING (prd_key)
    WHERE order_date IS NOT NULL AND qty IS NOT NULL
      AND unit_price IS NOT NULL AND line.cost IS NOT NULL
    GROUP BY ALL
)
SELECT years.*, earlier.profit_margin AS prior_year_margin
FROM years
LEFT JOIN years AS earlier
  ON earlier.prd_key = years.prd_key AND earlier.order_year = years.order_year - 1
