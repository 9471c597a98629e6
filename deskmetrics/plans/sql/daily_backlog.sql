WITH known AS (SELECT * FROM current_versions WHERE creation_date IS NOT NULL),
events AS (
  SELECT creation_date::DATE AS day, 1 AS opened, 0 AS resolved FROM known
  UNION ALL SELECT resolution_date::DATE, 0, 1 FROM known WHERE resolution_date IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM events)
SELECT strftime(day, '%Y-%m-%d') AS date, coalesce(sum(opened), 0)::BIGINT AS opened, coalesce(sum(resolved), 0)::BIGINT AS resolved,
       (sum(coalesce(sum(opened), 0) - coalesce(sum(resolved), 0)) OVER (ORDER BY day))::BIGINT AS backlog
FROM days LEFT JOIN events USING (day) GROUP BY day
