-- uses: silver_crm_cust_info, silver_erp_cust_az12
SELECT cst_gndr, gen, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS new_gen
FROM silver_crm_cust_info
LEFT JOIN silver_erp_cust_az12 ON cid = cst_key
GROUP BY ALL
