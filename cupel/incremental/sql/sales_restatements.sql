-- uses: tidy_order_lines
-- Merges the feed afresh as of every day on which it has a change, and as of the day before.
WITH usable AS (
    FROM tidy_order_lines WHERE change_type IN ('I', 'U', 'D') AND sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
moments AS (SELECT DISTINCT changed_at::DATE AS known_on, days_back FROM usable, (VALUES (0), (1)) AS back (days_back)),
deciding AS (
    FROM moments JOIN usable ON changed_at::DATE <= known_on - days_back
    QUALIFY row_number() OVER (
        PARTITION BY known_on, days_back, sls_ord_num, sls_prd_key ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
known AS (
    FROM deciding WHERE change_type <> 'D'
    UNION ALL BY NAME
    FROM (FROM moments, tidy_order_lines WHERE change_id IS NULL)
    ANTI JOIN deciding USING (known_on, days_back, sls_ord_num, sls_prd_key)
)
SELECT
    known_on,
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) FILTER (days_back = 0) AS line_count,
    coalesce(sum(sls_sales) FILTER (days_back = 0), 0)::BIGINT AS sales_amount,
    line_count - count(*) FILTER (days_back = 1) AS line_change,
    sales_amount - coalesce(sum(sls_sales) FILTER (days_back = 1), 0)::BIGINT AS amount_change
FROM known
GROUP BY known_on, order_month
HAVING line_change <> 0 OR amount_change <> 0
