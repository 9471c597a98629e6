SELECT priority, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM judged WHERE priority IS NOT NULL GROUP BY priority
