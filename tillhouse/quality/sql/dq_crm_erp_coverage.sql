WITH births AS (
    SELECT upper(trim(cust_key, ' ')) AS cust_key, count(DISTINCT birthdate) AS dates
    FROM erp_cust_info GROUP BY 1
),
places AS (
    SELECT upper(trim(cust_key, ' ')) AS cust_key,
           count(DISTINCT nullif(upper(trim(province, ' ')), '')) AS provinces
    FROM erp_locations GROUP BY 1
),
sold AS (
    SELECT cust_key, count(*) AS lines, sum(sales) AS sales FROM valued_lines GROUP BY cust_key
)
SELECT cust_key, known IS NOT NULL AS in_crm,
       CASE WHEN dates IS NULL THEN 'absent' WHEN dates = 0 THEN 'empty'
            WHEN dates = 1 THEN 'ok' ELSE 'conflict' END AS birthdate_link,
       CASE WHEN provinces IS NULL THEN 'absent' WHEN provinces = 0 THEN 'empty'
            WHEN provinces = 1 THEN 'ok' ELSE 'conflict' END AS province_link,
       coalesce(lines, 0) AS line_count, coalesce(sales, 0) AS total_sales
FROM (SELECT cust_key, TRUE AS known FROM silver_dim_customer)
FULL JOIN births USING (cust_key)
FULL JOIN places USING (cust_key)
LEFT JOIN sold USING (cust_key)
WHERE cust_key <> '' AND NOT (in_crm AND birthdate_link = 'ok' AND province_link = 'ok')
