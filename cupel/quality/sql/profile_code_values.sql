-- uses: raw_cells
SELECT table_name, column_name, value, count(*) AS row_count
FROM raw_cells
WHERE column_name IN ('cst_gndr', 'prd_line', 'gen', 'cntry', 'cat', 'subcat', 'maintenance')
GROUP BY ALL
ORDER BY ALL NULLS FIRST
