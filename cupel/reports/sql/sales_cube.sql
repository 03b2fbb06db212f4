-- uses: gold_sales_flat
SELECT grouping(order_year, country, category)::INT AS rolled_up, order_year, country, category,
    count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    count(DISTINCT order_number) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(order_date)::INT AS order_year FROM gold_sales_flat)
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
