-- The CRM records that have a key, those of the nightly delta included.
SELECT nullif(upper(trim(cust_key, ' ')), '') AS cust_key, cust_id AS customer_id,
       trim(cust_firstname, ' ') AS first_name, trim(cust_lastname, ' ') AS last_name,
       cust_email AS email, cust_phone AS phone,
       CASE WHEN upper(trim(cust_gender, ' ')) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(trim(cust_gender, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            ELSE 'Unknown' END AS gender,
       cust_create_date AS created_date, exported_at IS NOT NULL AS from_delta
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_delta) AS records
WHERE trim(records.cust_key, ' ') <> ''
