WITH unknown AS (
  SELECT customer_id, count(DISTINCT ticket_id) AS tickets,
         upper(regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS id
  FROM support_tickets
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL)
  GROUP BY customer_id
),
known AS (
  SELECT DISTINCT customer_id AS suggested_customer_id,
         upper(regexp_replace(customer_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS account
  FROM customer_accounts WHERE customer_id IS NOT NULL
),
near AS (
  SELECT customer_id, suggested_customer_id, CAST(damerau_levenshtein(id, account) AS INTEGER) AS edits, tickets
  FROM unknown, known WHERE damerau_levenshtein(id, account) <= 1
),
best AS (SELECT * FROM near QUALIFY edits = min(edits) OVER (PARTITION BY customer_id))
SELECT customer_id, suggested_customer_id, edits, count(*) OVER (PARTITION BY customer_id) AS choices, tickets FROM best
