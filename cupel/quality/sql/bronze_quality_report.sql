-- uses: check_customer_primary_key, check_customer_name_spaces, check_product_name_spaces, check_product_cost, check_product_date_order, check_sales_product_fk, check_sales_int_date, check_sales_date_order, profile_sales_repair, check_birthdate_range, check_location_customer_fk, check_category_unused, check_category_spaces, profile_code_values
WITH findings (check_name, result_rows) AS (
    SELECT 'check_customer_primary_key', count(*) FROM check_customer_primary_key
    UNION ALL SELECT 'check_customer_name_spaces', count(*) FROM check_customer_name_spaces
    UNION ALL SELECT 'check_product_name_spaces', count(*) FROM check_product_name_spaces
    UNION ALL SELECT 'check_product_cost', count(*) FROM check_product_cost
    UNION ALL SELECT 'check_product_date_order', count(*) FROM check_product_date_order
    UNION ALL SELECT 'check_sales_product_fk', count(*) FROM check_sales_product_fk
    UNION ALL SELECT 'check_sales_int_date', count(*) FROM check_sales_int_date
    UNION ALL SELECT 'check_sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'check_sales_measures', count(*) FROM check_sales_measures
    UNION ALL SELECT 'profile_sales_repair', count(*) FROM profile_sales_repair
    UNION ALL SELECT 'check_birthdate_range', count(*) FROM check_birthdate_range
    UNION ALL SELECT 'check_location_customer_fk', count(*) FROM check_location_customer_fk
    UNION ALL SELECT 'check_category_unused', count(*) FROM check_category_unused
    UNION ALL SELECT 'check_category_spaces', count(*) FROM check_category_spaces
    UNION ALL SELECT 'profile_' || column_name, count(row_count)
    FROM (SELECT unnest(['cst_gndr', 'prd_line', 'gen', 'cntry', 'cat', 'subcat', 'maintenance']) AS column_name)
    LEFT JOIN profile_code_values USING (column_name)
    GROUP BY column_name
)
SELECT *, if(check_name ^@ 'profile_', 'info', if(result_rows = 0, 'pass', 'fail')) AS status FROM findings
