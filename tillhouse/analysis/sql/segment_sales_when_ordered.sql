WITH sign_ups AS (
    SELECT cust_key, year(min(created_date)) AS first_year
    FROM standard_customer_records
    WHERE NOT from_delta
    GROUP BY cust_key
)
SELECT order_year, customer_segment,
       CASE WHEN order_year - first_year <= 1 THEN 'New'
            WHEN order_year - first_year <= 3 THEN 'Regular'
            ELSE 'Loyal' END AS segment_when_ordered,
       count(DISTINCT cust_key) AS customers, sum(sales) AS total_sales
FROM valued_lines JOIN sign_ups USING (cust_key)
WHERE order_year IS NOT NULL
GROUP BY ALL
