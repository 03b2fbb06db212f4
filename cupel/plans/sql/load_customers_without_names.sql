-- uses: silver_crm_cust_info
SELECT * REPLACE (NULL::TEXT AS cst_firstname, NULL::TEXT AS cst_lastname) FROM silver_crm_cust_info
