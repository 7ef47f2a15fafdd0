WITH merged AS (
    SELECT cust_key, customer_id, first_name, last_name, email, phone, gender,
           birthdate, province, country, created_date
    FROM standard_customer_records LEFT JOIN undisputed_erp_details USING (cust_key)
    QUALIFY row_number() OVER (
        PARTITION BY cust_key
        ORDER BY created_date DESC, customer_id DESC, first_name DESC, last_name DESC,
                 email DESC, phone DESC, gender DESC
    ) = 1
)
SELECT merged.*,
       CASE WHEN earlier.cust_key IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM merged LEFT JOIN silver_dim_customer AS earlier ON earlier.cust_key = merged.cust_key
