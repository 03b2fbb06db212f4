SELECT cntry,
    coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(cntry, ' '))],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS cleaned,
    count(*) AS row_count
FROM erp_loc_a101
GROUP BY ALL
