-- uses: silver_crm_cust_info, customer_identity_groups
SELECT survivor_id, group_size,
    arg_max(cst_key, place) FILTER (trim(cst_key, ' ') NOT IN ('', 'n/a')) AS cst_key,
    arg_max(cst_firstname, place) FILTER (trim(cst_firstname, ' ') NOT IN ('', 'n/a')) AS cst_firstname,
    arg_max(cst_lastname, place) FILTER (trim(cst_lastname, ' ') NOT IN ('', 'n/a')) AS cst_lastname,
    arg_max(cst_marital_status, place) FILTER (trim(cst_marital_status, ' ') NOT IN ('', 'n/a')) AS cst_marital_status,
    arg_max(cst_gndr, place) FILTER (trim(cst_gndr, ' ') NOT IN ('', 'n/a')) AS cst_gndr
FROM (SELECT *, row_number() OVER (ORDER BY cst_create_date NULLS FIRST, cst_id) AS place FROM silver_crm_cust_info)
JOIN customer_identity_groups USING (cst_id)
GROUP BY survivor_id, group_size
