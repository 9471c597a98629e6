SELECT j.ticket_id, j.customer_id, j.priority, j.resolution_time_hours, CAST(p.target_hours AS INTEGER) AS target_hours,
       CASE WHEN p.target_hours IS NULL THEN 'Unknown'
            WHEN j.resolution_time_hours <= p.target_hours THEN 'Within SLA'
            ELSE 'Breached SLA' END AS policy_status
FROM judged j LEFT JOIN sla_policy p ON j.priority = p.priority
