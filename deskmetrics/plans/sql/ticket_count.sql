SELECT count(*) AS raw_rows, count(*) FILTER (WHERE customer_id IS NOT NULL) AS processed_rows
FROM support_tickets
