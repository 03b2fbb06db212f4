-- uses: gold_sales_flat
WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month, sales_amount
    FROM gold_sales_flat
    WHERE order_date IS NOT NULL
),
calendar AS (
    SELECT category, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month, 0
    FROM sold
    GROUP BY category
),
monthly AS (
    SELECT category, month, sum(sales_amount)::BIGINT AS sales_amount
    FROM (FROM sold UNION ALL FROM calendar)
    GROUP BY ALL
)
SELECT *,
    (sum(sales_amount) OVER (PARTITION BY category, year(month) ORDER BY month))::BIGINT AS year_to_date,
    lag(sales_amount, 12) OVER (PARTITION BY category ORDER BY month) AS prior_year_amount,
    if(prior_year_amount > 0, (sales_amount - prior_year_amount) / prior_year_amount, NULL) AS growth
FROM monthly
