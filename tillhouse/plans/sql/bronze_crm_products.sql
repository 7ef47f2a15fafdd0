SELECT f[1]::BIGINT AS prd_id, f[2] AS prd_key, f[3] AS prd_name, f[4] AS prd_category,
       f[5] AS prd_subcategory, f[6]::DECIMAL(10, 2) AS prd_cost,
       f[7]::DECIMAL(10, 2) AS prd_list_price, f[8]::DATE AS prd_launch_date,
       f[9]::DATE AS prd_discontinued_date
FROM checked_export_lines
WHERE loaded AND source_table = 'crm_prd_info'
