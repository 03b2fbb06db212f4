SELECT cst_gndr, coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cleaned,
    count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
