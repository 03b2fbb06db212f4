SELECT sls_ord_num, sls_prd_key, sls_sales AS stated, sls_quantity::BIGINT * sls_price AS implied
FROM crm_sales_details
