WITH days AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))
               AS d
    FROM crm_sales_details
)
SELECT d::DATE AS calendar_date, year(d)::INT AS order_year, month(d)::INT AS month_number,
       strftime(d, '%b') AS month_name, strftime(d, '%Y-%m') AS year_month,
       'Q' || quarter(d) AS quarter_name
FROM days
