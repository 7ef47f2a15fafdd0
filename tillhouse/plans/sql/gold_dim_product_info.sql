SELECT prd_key, product_id, product_name, category, cost, list_price,
       CASE WHEN list_price > 2000 THEN 'Luxury'
            WHEN list_price > 1500 THEN 'Premium'
            WHEN list_price > 1000 THEN 'Mid-Range'
            ELSE 'Budget' END AS price_tier
FROM silver_dim_product
