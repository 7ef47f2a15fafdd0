SELECT f[1] AS cust_key, f[2]::DATE AS birthdate
FROM checked_export_lines
WHERE loaded AND source_table = 'erp_cust_info'
