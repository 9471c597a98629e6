SELECT CAST(row_number() OVER (ORDER BY count ASC, issue_category ASC NULLS LAST) AS INTEGER) AS position,
       issue_category, count
FROM (SELECT issue_category, count(*) AS count FROM judged GROUP BY issue_category) c
