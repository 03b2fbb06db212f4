SELECT year(bdate) < 1924 AS too_old, bdate > DATE '2025-01-01' AS in_future, count(*) AS row_count
FROM erp_cust_az12
GROUP BY ALL
