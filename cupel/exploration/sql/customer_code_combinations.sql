SELECT DISTINCT cst_marital_status, cst_gndr FROM crm_cust_info
