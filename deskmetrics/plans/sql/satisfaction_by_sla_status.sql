SELECT sla_status, count(*) AS total_tickets, count(satisfaction_score) AS rated_tickets,
       avg(satisfaction_score) AS avg_satisfaction
FROM judged GROUP BY sla_status
