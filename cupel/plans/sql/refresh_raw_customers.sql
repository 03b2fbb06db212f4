FROM crm_cust_info_next
