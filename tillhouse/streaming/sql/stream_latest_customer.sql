WITH seen AS (
    SELECT upper(trim(cust_key, ' ')) AS cust_key, count(*) AS records_seen
    FROM crm_cust_info
    GROUP BY 1
)
SELECT cust_key, customer_id, first_name, last_name, email, phone, gender, created_date,
       records_seen
FROM silver_dim_customer JOIN seen USING (cust_key)
