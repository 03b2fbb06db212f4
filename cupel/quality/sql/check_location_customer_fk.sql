-- uses: silver_crm_cust_info
WITH known AS (SELECT cst_key FROM silver_crm_cust_info)
SELECT *, (translate(cid, '-', '') = ANY (FROM known)) IS TRUE AS matches_when_cleaned
FROM erp_loc_a101
WHERE cid <> ALL (FROM known)
