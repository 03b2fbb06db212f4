-- uses: raw_cells
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    first(value ORDER BY number, value) FILTER (value IS NOT NULL) AS min_value,
    last(value ORDER BY number, value) FILTER (value IS NOT NULL) AS max_value,
    first(value ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM information_schema.columns
LEFT JOIN (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL) USING (table_name, column_name)
WHERE table_name IN (
    'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
)
GROUP BY ALL
