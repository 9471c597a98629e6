SELECT avg(resolution_time_hours) AS avg_resolution_hours FROM judged
