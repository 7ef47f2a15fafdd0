-- The product records that have a key, each key's best first.
SELECT upper(trim(prd_key, ' ')) AS prd_key, prd_id AS product_id, prd_name AS product_name,
       prd_category AS category, prd_cost AS cost, prd_list_price AS list_price,
       prd_launch_date AS launch_date, prd_discontinued_date AS discontinued_date,
       row_number() OVER (
           PARTITION BY upper(trim(prd_key, ' '))
           ORDER BY prd_launch_date DESC, prd_id DESC, prd_name DESC, prd_category DESC,
                    prd_cost DESC, prd_list_price DESC, prd_discontinued_date DESC
       ) AS standing
FROM crm_prd_info
WHERE trim(prd_key, ' ') <> ''
