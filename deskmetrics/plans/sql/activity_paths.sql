WITH events AS (
  SELECT * FROM ticket_activity
  WHERE ticket_id IS NOT NULL AND activity_type IS NOT NULL AND occurred_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY occurred_at, ticket_id, activity_type) = 1
),
steps AS (
  SELECT ticket_id, lag(activity_type) OVER w AS from_type, activity_type AS to_type,
         (epoch_us(occurred_at) - lag(epoch_us(occurred_at)) OVER w) / 3600000000 AS waited
  FROM events WINDOW w AS (PARTITION BY ticket_id ORDER BY occurred_at, activity_id)
  UNION ALL
  SELECT ticket_id, activity_type, NULL, NULL FROM events
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY occurred_at DESC, activity_id DESC) = 1
)
SELECT from_type, to_type, count(*) AS steps, count(DISTINCT ticket_id) AS tickets, avg(waited) AS avg_hours
FROM steps GROUP BY from_type, to_type
