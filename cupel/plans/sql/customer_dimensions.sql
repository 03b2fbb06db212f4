-- uses: tidy_customer_records, silver_erp_cust_az12, silver_erp_loc_a101
-- The customer dimension as built from each of the two customer extracts.
SELECT
    row_number() OVER (
        PARTITION BY extract_no ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST
    ) AS customer_key,
    *
FROM (
    -- Silver's columns under their business names.
    SELECT
        extract_no,
        cst_id AS customer_id,
        cst_key AS customer_number,
        cst_firstname AS first_name,
        cst_lastname AS last_name,
        cntry AS country,
        cst_marital_status AS marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
        bdate AS birthdate,
        cst_create_date AS create_date
    FROM tidy_customer_records
    LEFT JOIN silver_erp_cust_az12 AS details ON details.cid = cst_key
    LEFT JOIN silver_erp_loc_a101 AS locations ON locations.cid = cst_key
    WHERE recency = 1
)
