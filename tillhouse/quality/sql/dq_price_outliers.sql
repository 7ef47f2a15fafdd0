WITH priced AS (
    SELECT upper(trim(prd_key, ' ')) AS prd_key, year(order_date)::INT AS order_year,
           unit_price, qty
    FROM crm_sales_details
    WHERE unit_price > 0 AND trim(prd_key, ' ') <> '' AND order_date IS NOT NULL
),
medians AS (
    SELECT prd_key, order_year, list_sort(list(unit_price))[(count(*) + 1) // 2] AS usual_price,
           count(*) AS year_lines
    FROM priced
    GROUP BY prd_key, order_year
)
SELECT prd_key, order_year, unit_price, usual_price, count(*) AS order_lines,
       coalesce(sum(qty::DECIMAL(20, 0) * (unit_price - usual_price)), 0) AS sales_effect,
       year_lines
FROM priced JOIN medians USING (prd_key, order_year)
WHERE unit_price > 3 * usual_price OR 3 * unit_price < usual_price
GROUP BY ALL
