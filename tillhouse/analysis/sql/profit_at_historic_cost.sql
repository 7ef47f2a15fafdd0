WITH versions AS (
    SELECT prd_key, launch_date, cost
    FROM ranked_product_records
    WHERE launch_date IS NOT NULL
    QUALIFY standing = min(standing) OVER (PARTITION BY prd_key, launch_date)
),
costed AS (
    SELECT product.prd_key, year(order_date)::INT AS order_year,
           coalesce(qty, 0)::DECIMAL(20, 0) AS units, coalesce(unit_price, 0) AS price,
           product.cost AS cost_now,
           if(versions.prd_key IS NULL, product.cost, versions.cost) AS cost_then
    FROM crm_sales_details AS line
    JOIN silver_dim_product AS product ON product.prd_key = upper(trim(line.prd_key, ' '))
    ASOF LEFT JOIN versions
      ON versions.prd_key = product.prd_key AND order_date::DATE >= versions.launch_date
    WHERE order_date IS NOT NULL
)
SELECT prd_key, order_year, count(*) AS line_count,
       count(*) FILTER (cost_now IS DISTINCT FROM cost_then) AS restated_lines,
       sum(units * (price - coalesce(cost_now, 0))) AS current_cost_profit,
       sum(units * (price - coalesce(cost_then, 0))) AS historic_cost_profit
FROM costed
GROUP BY ALL
