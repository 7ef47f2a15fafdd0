SELECT * EXCLUDE (standing), discontinued_date IS NULL AS is_active
FROM ranked_product_records
WHERE standing = 1
