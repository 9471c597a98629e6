SELECT priority, count(*) FILTER (WHERE sla_status = 'Within SLA') AS within_sla,
       count(*) FILTER (WHERE sla_status = 'Breached SLA') AS breached_sla
FROM judged GROUP BY priority
