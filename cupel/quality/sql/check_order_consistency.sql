-- uses: silver_crm_sales_details
SELECT sls_ord_num, count(*) AS line_count,
    count(DISTINCT sls_cust_id) > 1 AS several_customers, count(DISTINCT sls_order_dt) > 1 AS several_dates
FROM silver_crm_sales_details
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num HAVING several_customers OR several_dates
