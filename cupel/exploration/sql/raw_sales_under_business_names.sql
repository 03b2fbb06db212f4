-- The raw columns under the fact's names.
SELECT
    sls_ord_num AS order_number,
    sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date,
    sls_due_dt AS due_date,
    sls_sales AS sales_amount,
    sls_quantity AS quantity,
    sls_price AS price
FROM crm_sales_details
