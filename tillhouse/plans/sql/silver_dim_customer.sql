SELECT cust_key, customer_id, first_name, last_name, email, phone, gender,
       birthdate, province, country, created_date
FROM standard_customer_records LEFT JOIN undisputed_erp_details USING (cust_key)
WHERE NOT from_delta
QUALIFY row_number() OVER (
    PARTITION BY cust_key
    ORDER BY created_date DESC, customer_id DESC, first_name DESC, last_name DESC,
             email DESC, phone DESC, gender DESC
) = 1
