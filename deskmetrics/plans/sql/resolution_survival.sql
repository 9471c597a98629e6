WITH spans AS (
  SELECT priority, resolution_date IS NOT NULL AS done,
         CAST(floor((epoch_us(coalesce(resolution_date, (SELECT max(loaded_at) FROM support_tickets))) // 1000000
                     - epoch_us(creation_date) // 1000000) / 3600) AS BIGINT) AS hours
  FROM standard_tickets WHERE creation_date IS NOT NULL
),
steps AS (
  SELECT priority, hours, count(*) FILTER (WHERE done) AS resolved,
         (SELECT count(*) FROM spans o WHERE o.priority IS NOT DISTINCT FROM s.priority AND o.hours >= s.hours) AS at_risk
  FROM spans s GROUP BY priority, hours
)
SELECT priority, hours, resolved, at_risk,
       product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY hours) AS unresolved_share
FROM steps WHERE resolved > 0
