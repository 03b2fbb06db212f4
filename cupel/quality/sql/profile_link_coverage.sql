-- uses: silver_crm_cust_info, silver_crm_prd_info, silver_crm_sales_details, silver_erp_cust_az12, silver_erp_loc_a101
WITH children (link, key) AS (
    SELECT unnest(['customer_details', 'customer_location']), cst_key FROM silver_crm_cust_info
    UNION ALL SELECT 'product_category', cat_id FROM silver_crm_prd_info WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'sales_product', sls_prd_key FROM silver_crm_sales_details
),
parents (link, key) AS (
    SELECT 'customer_details', cid FROM silver_erp_cust_az12
    UNION ALL SELECT 'customer_location', cid FROM silver_erp_loc_a101
    UNION ALL SELECT 'product_category', id FROM erp_px_cat_g1v2
    UNION ALL SELECT 'sales_product', prd_key FROM silver_crm_prd_info WHERE prd_end_dt IS NULL
),
matched AS (
    SELECT *,
        (SELECT count(*) FROM parents AS p WHERE p.link = c.link AND p.key = c.key) AS exact,
        (
            SELECT count(*) FROM parents AS p
            WHERE p.link = c.link AND upper(rtrim(p.key, ' ')) = upper(rtrim(c.key, ' '))
        ) AS loose
    FROM children AS c
)
SELECT
    link,
    count(exact) FILTER (key IS NULL) AS null_rows,
    count(*) FILTER (exact > 0) AS exact_rows,
    count(*) FILTER (exact = 0 AND loose > 0) AS loose_rows,
    count(key) FILTER (loose = 0) AS orphan_rows,
    count(*) FILTER (exact > 1) AS ambiguous_rows
FROM (SELECT unnest(['customer_details', 'customer_location', 'product_category', 'sales_product']) AS link)
LEFT JOIN matched USING (link)
GROUP BY link
