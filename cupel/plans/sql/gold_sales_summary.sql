-- uses: gold_sales_flat
SELECT year(order_date)::INT AS order_year, country, category,
    sum(sales_amount)::BIGINT AS sales_amount, sum(quantity)::BIGINT AS quantity, count(*) AS line_count
FROM gold_sales_flat
GROUP BY ALL
