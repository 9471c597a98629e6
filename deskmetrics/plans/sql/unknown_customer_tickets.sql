SELECT ticket_id, customer_id FROM judged j
WHERE NOT EXISTS (SELECT 1 FROM customer_accounts a WHERE a.customer_id = j.customer_id)
