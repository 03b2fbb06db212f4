-- uses: tidy_customer_records
WITH daily AS (
    SELECT cst_id, cst_create_date,
        struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS tracked
    FROM tidy_customer_records
    WHERE extract_no = 1 AND cst_create_date IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY cst_id, cst_create_date)
),
openings AS (
    FROM daily QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER history)::INT AS version, tracked.*,
    cst_create_date AS valid_from, lead(cst_create_date - 1) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY cst_id ORDER BY cst_create_date)
