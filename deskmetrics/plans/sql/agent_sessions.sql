WITH work AS (
  SELECT *, occurred_at - lag(occurred_at) OVER (PARTITION BY agent_id ORDER BY occurred_at) <= INTERVAL 60 MINUTE AS goes_on
  FROM ticket_activity WHERE agent_id IS NOT NULL AND occurred_at IS NOT NULL AND activity_type IN ('Reply', 'Note')
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE)
              OVER (PARTITION BY agent_id ORDER BY occurred_at RANGE UNBOUNDED PRECEDING) AS session
  FROM work
)
SELECT agent_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(DISTINCT activity_id) AS activities, count(DISTINCT ticket_id) AS tickets
FROM numbered GROUP BY agent_id, session
