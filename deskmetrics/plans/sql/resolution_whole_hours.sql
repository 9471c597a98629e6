SELECT ticket_id, priority,
       (epoch_us(resolution_date) - epoch_us(creation_date)) // 3600000000 AS resolution_hours
FROM support_tickets WHERE resolution_date IS NOT NULL
