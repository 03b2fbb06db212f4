SELECT records, count(*) AS customers
FROM (SELECT count(*) AS records FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id)
GROUP BY ALL
