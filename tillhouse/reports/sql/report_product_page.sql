WITH charts(visual, order_year, label, series, is_total, measures) AS (
    SELECT 'product_performance_matrix', order_year, product_name, price_tier, false,
           MAP {'total_sales': total_sales::DOUBLE, 'avg_selling_price': avg_selling_price,
                'profit_margin': profit_margin}
    FROM product_performance_matrix
    UNION ALL
    SELECT 'product_catalogue_totals', order_year, product_name, category, is_total,
           MAP {'total_sales': total_sales, 'total_orders': total_orders}
    FROM product_catalogue_totals
    UNION ALL
    SELECT 'orders_by_category', order_year, category, NULL, false,
           MAP {'total_orders': total_orders}
    FROM orders_by_category
    UNION ALL
    SELECT 'price_tier_composition', order_year, month_name, price_tier, false,
           MAP {'total_sales': total_sales}
    FROM price_tier_composition
)
SELECT visual, label, series, is_total, unnest(map_keys(measures)) AS measure,
       unnest(map_values(measures)) AS measure_value
FROM charts
WHERE order_year = 2021
