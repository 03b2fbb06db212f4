-- Every value of the six raw tables as text, with the number that orders it if it is an integer.
WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_cust_info) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_prd_info', *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_prd_info) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_sales_details', *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_sales_details)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_cust_az12', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_cust_az12) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_loc_a101', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_loc_a101) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_px_cat_g1v2', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_px_cat_g1v2)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT *,
    if(regexp_full_match(column_name, '(cst|prd|sls_cust)_id|prd_cost|sls_(.*_dt|sales|quantity|price)'), value::BIGINT, 0) AS number
FROM cells
