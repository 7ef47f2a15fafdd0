WITH sold AS (
    SELECT nullif(upper(trim(prd_key, ' ')), '') AS code, count(*) AS lines
    FROM crm_sales_details
    GROUP BY 1
)
SELECT prd_id, nullif(upper(trim(prd_key, ' ')), '') AS prd_key, prd_launch_date,
       prd_discontinued_date, (prd_launch_date - prd_discontinued_date)::INT AS days_early,
       coalesce(lines, 0) AS order_lines
FROM crm_prd_info LEFT JOIN sold ON code = upper(trim(prd_key, ' '))
WHERE prd_discontinued_date < prd_launch_date
