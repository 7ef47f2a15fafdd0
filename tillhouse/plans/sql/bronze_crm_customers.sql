SELECT f[1]::BIGINT AS cust_id, f[2] AS cust_key, f[3] AS cust_firstname, f[4] AS cust_lastname,
       f[5] AS cust_email, f[6] AS cust_phone, f[7] AS cust_gender,
       f[8]::TIMESTAMP AS cust_create_date
FROM checked_export_lines
WHERE loaded AND source_table = 'crm_cust_info'
