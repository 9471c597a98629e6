SELECT customer_id, ticket_id, issue_category, priority, status, creation_date, resolution_date,
       satisfaction_score, description, loaded_at, resolution_time_hours, creation_hour, creation_day,
       CASE WHEN target IS NULL THEN 'Unknown'
            WHEN resolution_time_hours <= target THEN 'Within SLA'
            ELSE 'Breached SLA' END AS sla_status,
       CAST(DATE '1970-01-01' + CAST(epoch_us(creation_date) // 86400000000 AS INTEGER) AS VARCHAR) AS day
FROM (
  SELECT *,
         (epoch_us(resolution_date) // 1000000 - epoch_us(creation_date) // 1000000) / 3600 AS resolution_time_hours,
         CAST((epoch_us(creation_date) % 86400000000) // 3600000000 AS INTEGER) AS creation_hour,
         CAST((epoch_us(creation_date) // 86400000000 + 4) % 7 + 1 AS INTEGER) AS creation_day,
         CASE priority WHEN 'Critical' THEN 4 WHEN 'High' THEN 8 WHEN 'Medium' THEN 24 WHEN 'Low' THEN 48 END AS target
  FROM support_tickets
  WHERE customer_id IS NOT NULL
) t
