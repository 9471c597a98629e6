SELECT customer_id, day AS date, count(*) AS total_tickets,
       count(*) FILTER (WHERE sla_status = 'Breached SLA') AS sla_breaches,
       avg(satisfaction_score) AS avg_satisfaction
FROM judged GROUP BY customer_id, day
