-- uses: customer_extract_pairs
WITH judged AS (
    SELECT *, row_number() OVER (ORDER BY earlier IS NULL, cst_id) AS customer_key,
        CASE
            WHEN earlier IS NULL THEN 'inserted'
            WHEN later IS NULL THEN 'missing'
            WHEN earlier IS DISTINCT FROM later
                AND coalesce(later.cst_create_date, '-infinity') >= coalesce(earlier.cst_create_date, '-infinity')
                THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM customer_extract_pairs
)
SELECT customer_key, unnest(if(action IN ('inserted', 'updated'), later, earlier)), action FROM judged
