WITH periods AS (
    SELECT order_year, min(calendar_date) AS opens, max(calendar_date) AS closes,
           (opens - INTERVAL 1 YEAR)::DATE AS prior_opens,
           if(closes = last_day(closes), last_day(closes - INTERVAL 1 YEAR),
              (closes - INTERVAL 1 YEAR)::DATE) AS prior_closes
    FROM order_calendar
    WHERE order_year <> 2020
    GROUP BY order_year
),
daily AS (SELECT order_date AS d, sum(sales) AS sales FROM valued_lines GROUP BY ALL)
SELECT order_year, coalesce(sum(sales) FILTER (d >= opens), 0) AS total_sales,
       coalesce(sum(sales) FILTER (d <= prior_closes), 0) AS prior_year_sales,
       coalesce((total_sales - prior_year_sales) / nullif(prior_year_sales, 0), 0) AS yoy_growth
FROM periods LEFT JOIN daily ON d BETWEEN prior_opens AND closes
GROUP BY order_year
