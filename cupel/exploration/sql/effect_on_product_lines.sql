SELECT prd_line,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sale', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'n/a'
    ) AS cleaned,
    count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
