-- uses: gold_sales_flat
WITH months AS (
    SELECT country, date_trunc('month', order_date)::DATE AS month, count(*) AS line_count,
        count(days) AS shipped_lines, count(days) FILTER (shipping_date > due_date) AS late_lines,
        avg(days) AS mean_days, list(days ORDER BY days) FILTER (days IS NOT NULL) AS times
    FROM (SELECT *, if(shipping_date >= order_date, shipping_date - order_date, NULL)::INT AS days FROM gold_sales_flat)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (times),
    times[(shipped_lines + 1) // 2] AS median_days, times[(95 * shipped_lines + 99) // 100] AS p95_days
FROM months
