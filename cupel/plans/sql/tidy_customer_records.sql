-- Every record of both customer extracts, cleaned, with its rank from the newest of its id.
SELECT
    extract_no,
    cst_id,
    cst_key,
    trim(r.cst_firstname, ' ') AS cst_firstname,
    trim(r.cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(r.cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date,
    row_number() OVER (
        PARTITION BY extract_no, cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, r.cst_firstname NULLS FIRST,
            r.cst_lastname NULLS FIRST, r.cst_marital_status NULLS FIRST, r.cst_gndr NULLS FIRST
    ) AS recency
FROM (SELECT 1 AS extract_no, * FROM crm_cust_info UNION ALL SELECT 2, * FROM crm_cust_info_next) AS r
WHERE cst_id IS NOT NULL
