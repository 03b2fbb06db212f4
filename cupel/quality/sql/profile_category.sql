-- uses: silver_crm_prd_info
SELECT cat, count(cat_id) AS product_versions
FROM (SELECT DISTINCT id, cat FROM erp_px_cat_g1v2) LEFT JOIN silver_crm_prd_info ON cat_id = id
GROUP BY cat
