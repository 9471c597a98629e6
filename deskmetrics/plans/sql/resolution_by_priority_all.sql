SELECT priority, avg(resolution_time_hours) AS resolution_time_hours
FROM judged WHERE priority IS NOT NULL GROUP BY priority
