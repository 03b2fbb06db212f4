-- uses: tidy_order_lines
FROM tidy_order_lines
WHERE change_type IN ('I', 'U', 'D') AND sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY changed_at DESC, change_id DESC) = 1
