SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sla_breaches DESC, total_tickets DESC, customer_id ASC) AS INTEGER) AS position,
         customer_id, total_tickets, avg_satisfaction, sla_breaches
  FROM (
    SELECT customer_id, count(ticket_id) AS total_tickets, avg(satisfaction_score) AS avg_satisfaction,
           count(*) FILTER (WHERE sla_status = 'Breached SLA') AS sla_breaches
    FROM judged GROUP BY customer_id
  ) m
) r WHERE position <= 10
