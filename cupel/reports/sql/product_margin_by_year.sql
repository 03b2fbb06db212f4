-- uses: fact_sales_as_of
SELECT *, if(sales_amount > 0, margin / sales_amount, NULL) AS margin_rate
FROM (
    SELECT product_number, year(order_date)::INT AS order_year,
        count(margin) AS costed_lines, count(*) - count(margin) AS uncosted_lines,
        coalesce(sum(sales_amount) FILTER (margin IS NOT NULL), 0)::BIGINT AS sales_amount,
        coalesce(sum(margin), 0)::BIGINT AS margin
    FROM fact_sales_as_of
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
