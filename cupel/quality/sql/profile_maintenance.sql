-- uses: silver_crm_prd_info
SELECT maintenance, count(cat_id) AS product_versions
FROM (SELECT DISTINCT id, maintenance FROM erp_px_cat_g1v2) LEFT JOIN silver_crm_prd_info ON cat_id = id
GROUP BY maintenance
