SELECT a.customer_id, a.account_name, a.support_plan,
       coalesce(m.total_tickets, 0) AS total_tickets, coalesce(m.sla_breaches, 0) AS sla_breaches,
       m.avg_satisfaction
FROM customer_accounts a
LEFT JOIN (
  SELECT customer_id, count(ticket_id) AS total_tickets, avg(satisfaction_score) AS avg_satisfaction,
         count(*) FILTER (WHERE sla_status = 'Breached SLA') AS sla_breaches
  FROM judged GROUP BY customer_id
) m ON a.customer_id = m.customer_id
