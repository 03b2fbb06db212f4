-- uses: gold_sales_flat
WITH revenue AS (
    SELECT product_number, sum(sales_amount)::BIGINT AS sales_amount
    FROM gold_sales_flat
    WHERE product_number IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(sales_amount) OVER best_first AS so_far,
        sum(sales_amount) OVER () AS total
    FROM revenue
    WHERE sales_amount > 0
    WINDOW best_first AS (ORDER BY sales_amount DESC, product_number)
)
SELECT product_number, sales_amount, position, so_far / total AS cumulative_share,
    CASE
        WHEN 100 * (so_far - sales_amount) < 80 * total THEN 'A'
        WHEN 100 * (so_far - sales_amount) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
