SELECT issue_category, avg(satisfaction_score) AS avg_satisfaction,
       CAST(sum(sla_breaches) AS BIGINT) AS customer_breach_sum
FROM processed GROUP BY issue_category
