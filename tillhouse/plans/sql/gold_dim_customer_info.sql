SELECT cust_key, customer_id, first_name, last_name,
       trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS customer_name,
       gender, birthdate,
       (2024 - year(birthdate) - (strftime(birthdate, '%m-%d') > '10-01')::INT)::INT
           AS customer_age,
       CASE WHEN year(birthdate) >= 2000 THEN 'Under 25'
            WHEN year(birthdate) >= 1990 THEN '25-34'
            WHEN year(birthdate) >= 1980 THEN '35-44'
            WHEN year(birthdate) >= 1970 THEN '45-54'
            WHEN year(birthdate) < 1970 THEN '55+'
            ELSE 'Unknown' END AS age_group,
       province, created_date,
       (DATE '2024-10-01' - created_date::DATE)::INT AS customer_tenure_days,
       round(customer_tenure_days / 365.25, 2)::DECIMAL(10, 2) AS customer_tenure_years,
       CASE WHEN year(created_date) >= 2023 THEN 'New'
            WHEN year(created_date) >= 2021 THEN 'Regular'
            ELSE 'Loyal' END AS customer_segment
FROM silver_dim_customer
