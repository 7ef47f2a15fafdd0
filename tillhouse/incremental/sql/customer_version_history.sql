WITH versions AS (
    SELECT *
    FROM standard_customer_records
    QUALIFY row_number() OVER (
        PARTITION BY cust_key, created_date
        ORDER BY customer_id DESC, first_name DESC, last_name DESC, email DESC,
                 phone DESC, gender DESC
    ) = 1
)
SELECT cust_key, (row_number() OVER in_time)::INT AS version_no, customer_id, first_name, last_name,
       email, phone, gender, created_date AS valid_from,
       lead(created_date) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY cust_key ORDER BY created_date NULLS FIRST)
