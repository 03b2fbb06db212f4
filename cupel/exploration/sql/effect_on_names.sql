SELECT name, trim(name, ' ') AS cleaned, count(*) AS row_count
FROM (SELECT unnest([cst_firstname, cst_lastname]) AS name FROM crm_cust_info)
GROUP BY ALL
