SELECT DISTINCT ticket_id, customer_id, issue_category, priority, status, creation_date, resolution_date,
       satisfaction_score, description, loaded_at
FROM support_tickets
