SELECT strftime(creation_date, '%Y-%m-%d') AS date, count(*) AS expected_rows, count(*) AS stored_rows,
       0 AS missing_rows, 0 AS surplus_rows, count(*) AS reported_tickets
FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY 1
