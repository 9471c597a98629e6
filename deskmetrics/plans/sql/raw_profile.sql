SELECT 'ticket_count' AS section, CAST(NULL AS VARCHAR) AS key, 'count' AS measure, CAST(count(*) AS DOUBLE) AS value
FROM support_tickets
UNION ALL
SELECT 'category_counts', issue_category, 'count', CAST(count(*) AS DOUBLE) FROM support_tickets GROUP BY issue_category
UNION ALL
SELECT 'priority_counts', priority, 'count', CAST(count(*) AS DOUBLE) FROM support_tickets GROUP BY priority
UNION ALL
SELECT 'whole_hours_by_priority', priority, 'avg_resolution_hours',
       avg((epoch_us(resolution_date) - epoch_us(creation_date)) // 3600000000)
FROM support_tickets WHERE resolution_date IS NOT NULL GROUP BY priority
