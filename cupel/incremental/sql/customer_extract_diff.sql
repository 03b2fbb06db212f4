-- uses: customer_extract_pairs
SELECT
    unnest(coalesce(later, earlier)),
    CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change,
    if(change = 'update', concat_ws(
        ',',
        if(earlier.cst_key IS DISTINCT FROM later.cst_key, 'cst_key', NULL),
        if(earlier.cst_firstname IS DISTINCT FROM later.cst_firstname, 'cst_firstname', NULL),
        if(earlier.cst_lastname IS DISTINCT FROM later.cst_lastname, 'cst_lastname', NULL),
        if(earlier.cst_marital_status <> later.cst_marital_status, 'cst_marital_status', NULL),
        if(earlier.cst_gndr <> later.cst_gndr, 'cst_gndr', NULL),
        if(earlier.cst_create_date IS DISTINCT FROM later.cst_create_date, 'cst_create_date', NULL)
    ), NULL) AS changed_columns
FROM customer_extract_pairs
WHERE earlier IS DISTINCT FROM later
