WITH
cc AS (SELECT issue_category, count(*) AS count FROM judged GROUP BY issue_category),
top5 AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY count DESC, issue_category ASC NULLS LAST) AS position, issue_category, count
    FROM cc
  ) r WHERE position <= 5
),
pr AS (
  SELECT priority, count(*) AS n,
         count(*) FILTER (WHERE sla_status = 'Within SLA') AS within_sla,
         count(*) FILTER (WHERE sla_status = 'Breached SLA') AS breached
  FROM judged GROUP BY priority
)
SELECT 'category_counts' AS section, issue_category AS key, 'count' AS measure, CAST(count AS DOUBLE) AS value FROM cc
UNION ALL
SELECT 'priority_counts', priority, 'count', CAST(n AS DOUBLE) FROM pr
UNION ALL
SELECT 'resolution_by_priority', priority, 'avg_resolution_hours', avg(resolution_time_hours)
FROM judged WHERE resolution_time_hours IS NOT NULL GROUP BY priority
UNION ALL
SELECT 'sla_pivot', priority, 'within_sla', CAST(within_sla AS DOUBLE) FROM pr
UNION ALL
SELECT 'sla_pivot', priority, 'breached_sla', CAST(breached AS DOUBLE) FROM pr
UNION ALL
SELECT 'hourly_counts', CAST(creation_hour AS VARCHAR), 'count', CAST(count(*) AS DOUBLE) FROM judged GROUP BY creation_hour
UNION ALL
SELECT 'headline_kpis', NULL, 'total_tickets', CAST(count(*) AS DOUBLE) FROM judged
UNION ALL
SELECT 'headline_kpis', NULL, 'avg_resolution_hours', avg(resolution_time_hours) FROM judged
UNION ALL
SELECT 'headline_kpis', NULL, 'sla_breach_rate',
       100.0 * count(*) FILTER (WHERE sla_status = 'Breached SLA') / nullif(count(*), 0) FROM judged
UNION ALL
SELECT 'headline_kpis', NULL, 'avg_satisfaction', avg(satisfaction_score) FROM judged
UNION ALL
SELECT 'top_categories', issue_category, 'position', CAST(position AS DOUBLE) FROM top5
UNION ALL
SELECT 'top_categories', issue_category, 'count', CAST(count AS DOUBLE) FROM top5
UNION ALL
SELECT 'breach_by_priority', priority, 'breached_sla_count', CAST(breached AS DOUBLE) FROM pr
UNION ALL
SELECT 'breach_by_priority', priority, 'breach_rate', 100.0 * breached / n FROM pr
