WITH cj AS (
  SELECT customer_id, ticket_id, issue_category, priority, status, creation_date, resolution_date,
         satisfaction_score, description, resolution_time_hours, creation_hour, creation_day,
         CASE WHEN target IS NULL THEN 'Unknown'
              WHEN resolution_time_hours <= target THEN 'Within SLA'
              ELSE 'Breached SLA' END AS sla_status
  FROM (
    SELECT *,
           (epoch_us(resolution_date) // 1000000 - epoch_us(creation_date) // 1000000) / 3600 AS resolution_time_hours,
           CAST((epoch_us(creation_date) % 86400000000) // 3600000000 AS INTEGER) AS creation_hour,
           CAST((epoch_us(creation_date) // 86400000000 + 4) % 7 + 1 AS INTEGER) AS creation_day,
           CASE priority WHEN 'Critical' THEN 4 WHEN 'High' THEN 8 WHEN 'Medium' THEN 24 WHEN 'Low' THEN 48 END AS target
    FROM current_versions WHERE customer_id IS NOT NULL
  ) t
)
SELECT j.customer_id, j.ticket_id, j.issue_category, j.priority, j.status, j.creation_date,
       j.resolution_date, j.satisfaction_score, j.description, j.resolution_time_hours,
       j.creation_hour, j.creation_day, j.sla_status, m.total_tickets, m.avg_satisfaction, m.sla_breaches
FROM cj j JOIN (
  SELECT customer_id, count(ticket_id) AS total_tickets, avg(satisfaction_score) AS avg_satisfaction,
         count(*) FILTER (WHERE sla_status = 'Breached SLA') AS sla_breaches
  FROM cj GROUP BY customer_id
) m ON j.customer_id = m.customer_id
