SELECT issue_category, priority, count(*) AS total_tickets,
       count(*) FILTER (WHERE sla_status = 'Breached SLA') AS sla_breaches,
       100.0 * count(*) FILTER (WHERE sla_status = 'Breached SLA') / count(*) AS breach_rate
FROM judged GROUP BY issue_category, priority
