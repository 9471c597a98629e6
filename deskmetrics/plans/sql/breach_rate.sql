SELECT 100.0 * count(*) FILTER (WHERE sla_status = 'Breached SLA') / nullif(count(*), 0) AS sla_breach_rate FROM judged
