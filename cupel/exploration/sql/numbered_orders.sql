SELECT DISTINCT dense_rank() OVER (ORDER BY sls_ord_num) AS order_key, sls_ord_num
FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL
