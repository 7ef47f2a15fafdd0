WITH measured AS (
    SELECT 'crm_cust_info' AS source_table,
           ['cust_key', 'cust_firstname', 'cust_lastname', 'cust_email', 'cust_phone',
            'cust_gender']
               AS names,
           [35, 100, 100, 120, 20, 10] AS widths,
           [list(cust_key), list(cust_firstname), list(cust_lastname), list(cust_email),
            list(cust_phone), list(cust_gender)] AS contents
    FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', ['prd_key', 'prd_name', 'prd_category', 'prd_subcategory'],
           [35, 150, 50, 50],
           [list(prd_key), list(prd_name), list(prd_category), list(prd_subcategory)]
    FROM crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', ['ord_number', 'prd_key', 'channel', 'status'], [35, 35, 20, 20],
           [list(ord_number), list(prd_key), list(channel), list(status)]
    FROM crm_sales_details
    UNION ALL
    SELECT 'erp_cust_info', ['cust_key'], [35], [list(cust_key)] FROM erp_cust_info
    UNION ALL
    SELECT 'erp_locations',
           ['cust_key', 'street_address', 'city', 'province', 'postal_code', 'country'],
           [35, 150, 50, 10, 10, 50],
           [list(cust_key), list(street_address), list(city), list(province), list(postal_code),
            list(country)]
    FROM erp_locations
),
by_column AS (
    SELECT source_table, unnest(names) AS column_name, unnest(widths) AS declared_width,
           unnest(contents) AS texts
    FROM measured
)
SELECT source_table, column_name, declared_width,
       list_max([length(t) FOR t IN texts])::INT AS max_length,
       coalesce(len([t FOR t IN texts IF length(t) > declared_width]), 0) AS rows_over
FROM by_column
