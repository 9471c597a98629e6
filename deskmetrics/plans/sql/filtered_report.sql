WITH
sel AS (SELECT * FROM judged WHERE priority IN ('Critical', 'High') OR priority IS NULL),
pc AS (SELECT priority, count(*) AS count FROM sel WHERE priority IS NOT NULL GROUP BY priority)
SELECT 'headline_kpis' AS section, CAST(NULL AS VARCHAR) AS key, 'total_tickets' AS measure, CAST(count(*) AS DOUBLE) AS value FROM sel
UNION ALL
SELECT 'headline_kpis', NULL, 'avg_resolution_hours', avg(resolution_time_hours) FROM sel
UNION ALL
SELECT 'headline_kpis', NULL, 'sla_breach_rate',
       100.0 * count(*) FILTER (WHERE sla_status = 'Breached SLA') / nullif(count(*), 0) FROM sel
UNION ALL
SELECT 'headline_kpis', NULL, 'avg_satisfaction', avg(satisfaction_score) FROM sel
UNION ALL
SELECT 'category_counts', issue_category, 'count', CAST(count(*) AS DOUBLE) FROM sel
WHERE issue_category IS NOT NULL GROUP BY issue_category
UNION ALL
SELECT 'priority_counts', priority, 'count', CAST(count AS DOUBLE) FROM pc
UNION ALL
SELECT 'priority_share', priority, 'count', CAST(count AS DOUBLE) FROM pc
UNION ALL
SELECT 'priority_share', priority, 'share_pct', 100.0 * count / sum(count) OVER () FROM pc
UNION ALL
SELECT 'resolution_by_priority_all', priority, 'resolution_time_hours', avg(resolution_time_hours) FROM sel
WHERE priority IS NOT NULL GROUP BY priority
UNION ALL
SELECT 'sla_counts', priority || '|' || sla_status, 'count', CAST(count(*) AS DOUBLE) FROM sel
WHERE priority IS NOT NULL GROUP BY priority, sla_status
