WITH lines AS (
    SELECT cust_key, order_date, sales,
           date_trunc('month', min(order_date) OVER (PARTITION BY cust_key))::DATE AS cohort_month
    FROM valued_lines
    WHERE cust_key IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT cust_key) AS cohort_customers FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       cohort_customers, count(DISTINCT cust_key) AS active_customers,
       active_customers / cohort_customers AS retention, sum(sales) AS total_sales
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
