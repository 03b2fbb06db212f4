SELECT translate(regexp_replace(cid, '[0-9]', '9', 'g'), ' ', '_') AS pattern, count(*) AS row_count
FROM erp_loc_a101
GROUP BY ALL
