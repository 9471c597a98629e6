SELECT CAST(row_number() OVER (ORDER BY priority ASC NULLS LAST, sla_status ASC NULLS LAST) AS INTEGER) AS position,
       priority, sla_status, count
FROM (SELECT priority, sla_status, count(*) AS count FROM judged GROUP BY priority, sla_status) c
