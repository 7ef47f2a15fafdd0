SELECT * FROM gold_sales_analytics
