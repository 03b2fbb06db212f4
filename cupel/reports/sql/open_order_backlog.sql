-- uses: gold_sales_flat
SELECT category, snapshot_date, count(*) AS open_lines, coalesce(sum(sales_amount), 0)::BIGINT AS open_amount,
    count(*) FILTER (due_date < snapshot_date) AS overdue_lines
FROM (
    SELECT category, sales_amount, due_date,
        unnest(range(order_date, least(shipping_date, DATE '2025-01-01'), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM gold_sales_flat
)
GROUP BY ALL
