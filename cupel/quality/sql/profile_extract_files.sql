WITH declared AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS header
    FROM information_schema.columns
    WHERE table_name IN (
        'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
    )
    GROUP BY table_name
)
SELECT file_name, count(*) - 1 AS data_lines, count(*) FILTER (ends_with(line_text, chr(13))) AS crlf_lines,
    max(length(line_text))::INTEGER AS longest_line,
    lower(translate(arg_min(line_text, line_no), ' ' || chr(13) || chr(65279), '')) = header AS header_matches
FROM extract_lines LEFT JOIN declared ON starts_with(file_name, table_name || '/')
GROUP BY file_name, header
