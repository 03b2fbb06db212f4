SELECT sls_ord_num, sls_prd_key, count(*) AS row_count, count(DISTINCT line) AS distinct_rows
FROM crm_sales_details AS line
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY sls_ord_num, sls_prd_key
HAVING row_count > 1
