SELECT a.support_plan, count(*) AS total_tickets,
       count(*) FILTER (WHERE j.sla_status = 'Breached SLA') AS sla_breaches,
       100.0 * count(*) FILTER (WHERE j.sla_status = 'Breached SLA') / count(*) AS breach_rate,
       avg(j.satisfaction_score) AS avg_satisfaction
FROM judged j LEFT JOIN customer_accounts a ON j.customer_id = a.customer_id
GROUP BY a.support_plan
