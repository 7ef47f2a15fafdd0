-- The gold lines with their period and amounts, missing numbers counting as 0.
-- The two lists are never null, so counting them counts a missing key as one value.
SELECT *, year(order_date)::INT AS order_year, month(order_date)::INT AS month_number,
       strftime(order_date, '%b') AS month_name,
       coalesce(qty::DECIMAL(20, 0) * unit_price, 0) AS sales,
       coalesce(qty::DECIMAL(20, 0) * (coalesce(unit_price, 0) - coalesce(cost, 0)), 0) AS profit,
       [order_id] AS an_order, [cust_key] AS a_customer
FROM gold_sales_analytics
