WITH dates AS (
    SELECT 'order' AS calendar_name, year(order_date) AS y FROM gold_sales_analytics
    UNION ALL
    SELECT 'birth', year(birthdate) FROM gold_sales_analytics
),
days AS (
    SELECT calendar_name, unnest(generate_series(
               make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY)) AS d
    FROM dates
    GROUP BY calendar_name
)
SELECT calendar_name, d::DATE AS calendar_date, year(d)::INT AS calendar_year,
       quarter(d)::INT AS quarter_number, 'Qtr ' || quarter(d) AS quarter_name,
       month(d)::INT AS month_number, monthname(d) AS month_name, day(d)::INT AS day_of_month
FROM days
