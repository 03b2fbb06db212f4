-- uses: gold_sales_flat
WITH sold AS (
    SELECT country, year(order_date)::INT AS order_year, product_number,
        sum(sales_amount)::BIGINT AS sales_amount, count(*) AS line_count
    FROM gold_sales_flat
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year,
    (row_number() OVER (PARTITION BY country, order_year ORDER BY sales_amount DESC, product_number))::INT
        AS position,
    product_number, sales_amount, line_count
FROM sold
QUALIFY position <= 10
