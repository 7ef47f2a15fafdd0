SELECT order_year, product_name, price_tier, sum(sales) AS total_sales,
       coalesce(sum(sales) / nullif(sum(qty), 0), 0) AS avg_selling_price,
       coalesce(sum(profit) / nullif(sum(sales), 0), 0) AS profit_margin
FROM shown_lines
GROUP BY ALL
