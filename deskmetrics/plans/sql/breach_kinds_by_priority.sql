SELECT priority, count(*) FILTER (WHERE sla_status = 'Within SLA') AS within_sla,
       count(*) FILTER (WHERE sla_status = 'Breached SLA' AND resolution_time_hours IS NULL) AS open_breaches,
       count(*) FILTER (WHERE sla_status = 'Breached SLA' AND resolution_time_hours IS NOT NULL) AS late_breaches
FROM judged WHERE sla_status <> 'Unknown' GROUP BY priority
