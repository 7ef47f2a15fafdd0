WITH sold AS (SELECT cust_key, sum(sales) AS sales FROM valued_lines GROUP BY ALL)
SELECT customer_segment AS segment_before,
       CASE WHEN year(created_date) >= 2024 THEN 'New'
            WHEN year(created_date) >= 2022 THEN 'Regular'
            ELSE 'Loyal' END AS segment_after,
       age_group AS age_group_before,
       CASE WHEN year(birthdate) > 2000 THEN 'Under 25'
            WHEN year(birthdate) > 1990 THEN '25-34'
            WHEN year(birthdate) > 1980 THEN '35-44'
            WHEN year(birthdate) > 1970 THEN '45-54'
            WHEN year(birthdate) <= 1970 THEN '55+'
            ELSE 'Unknown' END AS age_group_after,
       count(*) AS customers, coalesce(sum(sales), 0) AS total_sales
FROM gold_dim_customer_info LEFT JOIN sold USING (cust_key)
GROUP BY ALL
