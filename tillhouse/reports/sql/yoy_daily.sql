WITH daily AS (SELECT order_date, sum(sales) AS sales FROM valued_lines GROUP BY ALL)
SELECT calendar_date, (calendar_date - INTERVAL 1 YEAR)::DATE AS prior_date,
       coalesce(today.sales, 0) AS total_sales, coalesce(earlier.sales, 0) AS prior_year_sales,
       coalesce((total_sales - prior_year_sales) / nullif(prior_year_sales, 0), 0) AS yoy_growth
FROM order_calendar
LEFT JOIN daily AS today ON today.order_date = calendar_date
LEFT JOIN daily AS earlier ON earlier.order_date = (calendar_date - INTERVAL 1 YEAR)::DATE
WHERE order_year <> 2020
