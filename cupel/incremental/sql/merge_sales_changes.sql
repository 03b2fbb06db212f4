-- uses: silver_crm_sales_details, deciding_changes
SELECT * EXCLUDE (dwh_create_date)
FROM silver_crm_sales_details
ANTI JOIN deciding_changes USING (sls_ord_num, sls_prd_key)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, change_type) FROM deciding_changes WHERE change_type <> 'D'
