WITH restated AS (
    SELECT *
    FROM crm_sales_delta
    WHERE ord_id IS NOT NULL
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY ord_id)
)
SELECT *, NULL::TIMESTAMP AS exported_at
FROM silver_fact_orders ANTI JOIN restated ON ord_id = order_id
UNION ALL
SELECT ord_id, ord_number, cust_key, nullif(upper(trim(line.prd_key, ' ')), ''), qty, unit_price,
       cost, order_date, nullif(upper(trim(channel, ' ')), ''), exported_at
FROM restated AS line
LEFT JOIN silver_dim_customer ON customer_id = cust_id
LEFT JOIN silver_dim_product AS product ON product.prd_key = upper(trim(line.prd_key, ' '))
