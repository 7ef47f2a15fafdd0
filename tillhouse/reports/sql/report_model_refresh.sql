SELECT order_id, cust_key, prd_key, province, customer_age::BIGINT AS customer_age,
       qty::BIGINT AS qty, unit_price::DOUBLE AS unit_price, cost::DOUBLE AS cost, order_date,
       (line.qty::DECIMAL(20, 0) * (line.unit_price - line.cost))::DECIMAL(38, 2)
           AS line_gross_profit,
       order_year, month_name, year_month, quarter_name
FROM gold_sales_analytics AS line LEFT JOIN order_calendar ON calendar_date = order_date
