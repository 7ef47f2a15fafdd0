-- What the ERP says of each key, where it says only one thing.
SELECT upper(trim(cust_key, ' ')) AS cust_key,
       if(count(DISTINCT birthdate) = 1, max(birthdate), NULL) AS birthdate,
       if(count(DISTINCT province) = 1, max(province), NULL) AS province,
       if(count(DISTINCT country) = 1, max(country), NULL) AS country
FROM (
    SELECT cust_key, birthdate FROM erp_cust_info
    UNION ALL BY NAME
    SELECT cust_key, nullif(upper(trim(province, ' ')), '') AS province, country FROM erp_locations
)
GROUP BY 1
