WITH spelled AS (
  SELECT value FROM (VALUES
    ('issue_category', 'Login Issues'), ('issue_category', 'Performance'), ('issue_category', 'Billing'),
    ('issue_category', 'Security'), ('issue_category', 'API Integration'), ('issue_category', 'Database'),
    ('issue_category', 'Networking'), ('issue_category', 'Storage'),
    ('priority', 'Low'), ('priority', 'Medium'), ('priority', 'High'), ('priority', 'Critical'),
    ('status', 'New'), ('status', 'In Progress'), ('status', 'Resolved'), ('status', 'Closed'), ('status', 'Escalated')
  ) v(kind, value)
),
cleaned AS (
  SELECT *,
         lower(trim(regexp_replace(issue_category, '[\s\x{00A0}]+', ' ', 'g'))) AS c,
         lower(trim(regexp_replace(priority, '[\s\x{00A0}]+', ' ', 'g'))) AS p,
         lower(trim(regexp_replace(status, '[\s\x{00A0}]+', ' ', 'g'))) AS s
  FROM current_versions
)
SELECT ticket_id, upper(regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS customer_id,
       coalesce((SELECT max(value) FROM spelled WHERE lower(value) = c), issue_category) AS issue_category,
       coalesce((SELECT max(value) FROM spelled WHERE lower(value) = p), priority) AS priority,
       coalesce((SELECT max(value) FROM spelled WHERE lower(value) = s), status) AS status,
       creation_date, resolution_date, satisfaction_score, description, loaded_at
FROM cleaned
