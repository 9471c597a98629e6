SELECT priority, sla_status, count(*) AS count FROM judged GROUP BY priority, sla_status
