SELECT cst_id, coalesce(cst_lastname, cst_firstname, cst_key, 'n/a') AS display_name FROM crm_cust_info
