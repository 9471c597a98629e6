SELECT creation_day, count(*) AS count FROM judged GROUP BY creation_day
