WITH known AS (SELECT * FROM standard_tickets WHERE customer_id IS NOT NULL AND creation_date IS NOT NULL),
spans AS (SELECT * FROM known WHERE resolution_date IS NULL OR resolution_date > creation_date),
levels AS (
  SELECT a.customer_id, a.creation_date AS since,
         (SELECT count(*) FROM spans b WHERE b.customer_id = a.customer_id AND b.creation_date <= a.creation_date
            AND (b.resolution_date IS NULL OR b.resolution_date > a.creation_date)) AS open
  FROM spans a
),
peaks AS (
  SELECT customer_id, open, since FROM levels
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY open DESC, since) = 1
)
SELECT customer_id, coalesce(open, 0) AS peak_open, since AS peak_at
FROM (SELECT DISTINCT customer_id FROM known) LEFT JOIN peaks USING (customer_id)
