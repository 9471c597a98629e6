SELECT creation_day, creation_hour, count(*) AS count,
       count(*) FILTER (WHERE sla_status = 'Breached SLA') AS breaches
FROM judged GROUP BY creation_day, creation_hour
