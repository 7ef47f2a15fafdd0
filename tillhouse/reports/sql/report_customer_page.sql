WITH charts(visual, order_year, label, series, measures) AS (
    SELECT 'top_customers_by_profit', order_year, customer_name, NULL::VARCHAR,
           MAP {'total_sales': total_sales::DOUBLE}
    FROM top_customers_by_profit
    UNION ALL
    SELECT 'monthly_customer_value', order_year, month_name, NULL,
           MAP {'profit_per_customer': profit_per_customer, 'unique_customers': unique_customers}
    FROM monthly_customer_value
    UNION ALL
    SELECT 'segment_sales_by_month', order_year, month_name, customer_segment,
           MAP {'total_sales': total_sales}
    FROM segment_sales_by_month
    UNION ALL
    SELECT 'age_gender_matrix', order_year, age_group, cell, MAP {'sales_per_customer': v}
    FROM age_gender_matrix
    UNPIVOT (v FOR cell IN (female, male, unknown_gender, no_customer, all_genders))
)
SELECT visual, label, series, unnest(map_keys(measures)) AS measure,
       unnest(map_values(measures)) AS measure_value
FROM charts
WHERE order_year = 2021
