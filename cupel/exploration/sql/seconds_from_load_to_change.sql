SELECT change_id, date_diff('second', TIMESTAMP '2025-01-01', changed_at) AS seconds FROM crm_sales_feed
