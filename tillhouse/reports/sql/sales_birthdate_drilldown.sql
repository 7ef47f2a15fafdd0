WITH levels AS (
    SELECT *, unnest(if(birthdate IS NULL, ['unknown'], ['year', 'quarter', 'month', 'day']))
               AS drill_level
    FROM valued_lines
)
SELECT drill_level, date_trunc(nullif(drill_level, 'unknown'), birthdate)::DATE AS period_start,
       sum(sales) AS total_sales, count(DISTINCT an_order) AS total_orders,
       count(DISTINCT a_customer) AS unique_customers
FROM levels
GROUP BY 1, 2
