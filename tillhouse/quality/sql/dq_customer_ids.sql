WITH ids AS (
    SELECT cust_id, count(*) AS records,
           count(DISTINCT nullif(upper(trim(cust_key, ' ')), '')) AS distinct_keys
    FROM crm_cust_info
    GROUP BY cust_id
    HAVING cust_id IS NULL OR count(*) > 1
),
held AS (SELECT customer_id, count(*) AS n FROM silver_dim_customer GROUP BY ALL),
ordered AS (
    SELECT cust_id, count(*) AS lines, sum(qty::DECIMAL(20, 0) * unit_price) AS sales
    FROM crm_sales_details
    GROUP BY ALL
)
SELECT cust_id, records, distinct_keys, coalesce(n, 0) AS current_keys,
       coalesce(lines, 0) AS order_lines, coalesce(lines * (n - 1), 0) AS extra_lines,
       coalesce(sales * (n - 1), 0)::DECIMAL(38, 2) AS extra_sales
FROM ids
LEFT JOIN ordered USING (cust_id)
LEFT JOIN held ON customer_id IS NOT DISTINCT FROM cust_id
