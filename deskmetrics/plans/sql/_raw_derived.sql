SELECT ticket_id, priority, creation_date, resolution_date,
       (epoch_us(resolution_date) // 1000000 - epoch_us(creation_date) // 1000000) / 3600 AS resolution_time_hours,
       CAST((epoch_us(creation_date) % 86400000000) // 3600000000 AS INTEGER) AS creation_hour,
       CAST((epoch_us(creation_date) // 86400000000 + 4) % 7 + 1 AS INTEGER) AS creation_day,
       CASE priority WHEN 'Critical' THEN 4 WHEN 'High' THEN 8 WHEN 'Medium' THEN 24 WHEN 'Low' THEN 48 END AS target
FROM support_tickets
