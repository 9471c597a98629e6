SELECT priority, avg(resolution_time_hours) AS avg_resolution_hours
FROM judged WHERE resolution_time_hours IS NOT NULL GROUP BY priority
