SELECT ticket_id, priority, resolution_time_hours,
       CASE WHEN target IS NULL THEN 'Unknown' WHEN resolution_time_hours <= target THEN 'Within SLA'
            ELSE 'Breached SLA' END AS sla_status
FROM raw_derived
