SELECT j.customer_id, j.ticket_id, j.issue_category, j.priority, j.status, j.creation_date,
       j.resolution_date, j.satisfaction_score, j.description, j.resolution_time_hours,
       j.creation_hour, j.creation_day, j.sla_status, m.total_tickets, m.avg_satisfaction, m.sla_breaches,
       j.loaded_at, j.day
FROM judged j
JOIN (
  SELECT customer_id, count(ticket_id) AS total_tickets, avg(satisfaction_score) AS avg_satisfaction,
         count(*) FILTER (WHERE sla_status = 'Breached SLA') AS sla_breaches
  FROM judged GROUP BY customer_id
) m ON j.customer_id = m.customer_id
