WITH charts(visual, order_year, label, measures) AS (
    SELECT 'kpi_cards', order_year, NULL::VARCHAR,
           MAP {'total_sales': total_sales::DOUBLE, 'profit_margin': profit_margin}
    FROM kpi_cards
    UNION ALL
    SELECT 'yoy_growth_card', order_year, NULL, MAP {'yoy_growth': yoy_growth}
    FROM yoy_growth_card
    UNION ALL
    SELECT 'sales_by_province', order_year, province, MAP {'total_sales': total_sales}
    FROM sales_by_province
    UNION ALL
    SELECT 'order_channel_mix', order_year, order_channel,
           MAP {'total_orders': total_orders, 'avg_order_value': avg_order_value}
    FROM order_channel_mix
    UNION ALL
    SELECT 'monthly_unit_economics', order_year, month_name,
           MAP {'sales_per_customer': sales_per_customer, 'avg_selling_price': avg_selling_price}
    FROM monthly_unit_economics
    UNION ALL
    SELECT 'monthly_sales_margin', order_year, month_name,
           MAP {'total_sales': total_sales, 'profit_margin': profit_margin}
    FROM monthly_sales_margin
)
SELECT visual, label, unnest(map_keys(measures)) AS measure,
       unnest(map_values(measures)) AS measure_value
FROM charts
WHERE order_year = 2021
