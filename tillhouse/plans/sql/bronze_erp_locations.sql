SELECT f[1] AS cust_key, f[2] AS street_address, f[3] AS city, f[4] AS province,
       f[5] AS postal_code, f[6] AS country
FROM checked_export_lines
WHERE loaded AND source_table = 'erp_locations'
