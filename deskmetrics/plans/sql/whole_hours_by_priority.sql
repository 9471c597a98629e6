SELECT priority, avg((epoch_us(resolution_date) - epoch_us(creation_date)) // 3600000000) AS avg_resolution_hours
FROM support_tickets WHERE resolution_date IS NOT NULL GROUP BY priority
