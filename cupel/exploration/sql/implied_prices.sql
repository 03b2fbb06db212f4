SELECT sls_ord_num, sls_prd_key, sls_price AS stated, sls_sales::BIGINT // nullif(sls_quantity, 0) AS implied
FROM crm_sales_details
