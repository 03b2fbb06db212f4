-- uses: silver_crm_sales_details
SELECT sls_order_dt AS order_date, count(*) AS row_count FROM silver_crm_sales_details GROUP BY ALL
