SELECT CASE change_type WHEN 'I' THEN 'new' WHEN 'U' THEN 'corrected' WHEN 'D' THEN 'deleted' ELSE 'n/a' END AS kind,
    count(*) AS row_count
FROM crm_sales_feed
GROUP BY kind
