-- uses: silver_crm_cust_info, next_customers
-- Every customer id of either extract, with its clean row in each.
SELECT coalesce(earlier.cst_id, later.cst_id) AS cst_id, earlier, later
FROM (SELECT earlier FROM (SELECT * EXCLUDE (dwh_create_date) FROM silver_crm_cust_info) AS earlier)
FULL JOIN (SELECT later FROM next_customers AS later) ON earlier.cst_id = later.cst_id
