FROM erp_cust_az12 WHERE lower(cid) ^@ 'nas'
