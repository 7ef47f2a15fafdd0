SELECT f[1]::BIGINT AS ord_id, f[2] AS ord_number, f[3]::BIGINT AS cust_id, f[4] AS prd_key,
       f[5]::INT AS qty, f[6]::DECIMAL(10, 2) AS unit_price, f[7]::TIMESTAMP AS order_date,
       f[8]::TIMESTAMP AS ship_date, f[9]::TIMESTAMP AS due_date, f[10] AS channel, f[11] AS status
FROM checked_export_lines
WHERE loaded AND source_table = 'crm_sales_details'
