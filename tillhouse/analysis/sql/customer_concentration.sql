SELECT cust_key, sum(sales) AS total_sales, rank() OVER from_the_top AS sales_rank,
       coalesce(sum(total_sales) OVER from_the_top / nullif(sum(total_sales) OVER (), 0), 0)
           AS cumulative_sales_share,
       cume_dist() OVER from_the_top AS cumulative_customer_share
FROM shown_lines
WHERE cust_key IS NOT NULL
GROUP BY cust_key
WINDOW from_the_top AS (ORDER BY sum(sales) DESC)
