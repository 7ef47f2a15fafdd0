WITH levels AS (
    SELECT *, unnest(if(order_date IS NULL, ['undated'], ['year', 'quarter', 'month', 'day']))
               AS drill_level
    FROM valued_lines
)
SELECT drill_level, date_trunc(nullif(drill_level, 'undated'), order_date)::DATE AS period_start,
       sum(sales) AS total_sales, sum(profit) AS gross_profit,
       count(DISTINCT an_order) AS total_orders, count(DISTINCT a_customer) AS unique_customers
FROM levels
GROUP BY 1, 2
UNION ALL
SELECT 'total', NULL, coalesce(sum(sales), 0), coalesce(sum(profit), 0),
       count(DISTINCT an_order), count(DISTINCT a_customer)
FROM valued_lines
