SELECT gen,
    coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a')
        AS cleaned,
    count(*) AS row_count
FROM erp_cust_az12
GROUP BY ALL
