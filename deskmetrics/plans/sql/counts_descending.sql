SELECT CAST(row_number() OVER (ORDER BY count DESC, priority ASC NULLS LAST) AS INTEGER) AS position,
       priority, count
FROM (SELECT priority, count(*) AS count FROM judged GROUP BY priority) c
