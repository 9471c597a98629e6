SELECT priority, count(*) AS count FROM judged GROUP BY priority
